"""Password, token and key detection using three regex rules, plus a character-level network for other candidates."""

import re
from collections.abc import Iterator, Sequence
from functools import cache

from promptmill.llm.sensitive.char_network import CharNetwork
from promptmill.llm.sensitive.detection import Detector, LabelledText, Patterns, Span
from promptmill.llm.sensitive.examples import generate_secret_examples

_RULE_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.I | re.A,
    ),
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
RULE_KINDS = tuple(_RULE_PATTERNS)
_MIN_ASSIGNED_CHARS = 12

_LONG_TOKEN_PATTERN = re.compile("[A-Za-z0-9+/_.-]{16,}={0,2}")
_DIGIT_OR_MIXED_CASE_PATTERN = re.compile("[0-9]|[a-z][A-Z]")
_ASSIGNED_VALUE_PATTERN = re.compile(
    r"""(?:pass|pwd|secret|token|key|credential|auth)\w{0,24}["']? {0,8}(?:=>|:=|[:=]) {0,8}["']?([^\s"',;]{6,})""",
    re.I,
)
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
_KEY_BLOCK_PATTERN = re.compile("-----BEGIN [A-Z ]+-----[^-]+-----END [A-Z ]+-----")


def fit_secret_detector(
    examples: Sequence[LabelledText], recall: float = 0.98
) -> Detector:
    """Train a detector on labelled texts, calibrating thresholds to reach ``recall`` on held-out positive candidates.

    Three rules apply regardless of training, each reporting its leftmost non-overlapping matches: ``assign``, a
    password, secret, token or API key assignment (name included) with a value of 12 or more characters; ``access``,
    18 or more uppercase letters and digits starting with AKIA; and ``hex``, 16 or more lowercase hexadecimal digits.
    The network adds the kinds ``token``, ``credential`` and ``key_block``.
    """
    patterns = Patterns(
        (*RULE_KINDS, "token", "credential", "key_block"),
        _find_rule_spans,
        _find_candidate_spans,
    )
    return Detector.fit(patterns, examples, _spans_overlap, CharNetwork.fit, recall)


@cache
def default_secret_detector() -> Detector:
    """Return the detector trained on the built-in synthetic examples."""
    return fit_secret_detector(generate_secret_examples(16_000))


def _find_rule_spans(text: str) -> Iterator[Span]:
    assignments = (
        _RULE_PATTERNS["assign"].finditer(text)
        if _has_assignment_operator(text)
        else ()
    )
    yield from (
        Span("assign", *match.span())
        for match in assignments
        if len(match[2]) >= _MIN_ASSIGNED_CHARS
    )
    for kind in ("access", "hex"):
        yield from (
            Span(kind, *match.span()) for match in _RULE_PATTERNS[kind].finditer(text)
        )


def _find_candidate_spans(text: str) -> Iterator[Span]:
    for match in _LONG_TOKEN_PATTERN.finditer(text):
        if _DIGIT_OR_MIXED_CASE_PATTERN.search(match[0]):
            yield Span(
                "token", match.start(), match.start() + len(match[0].rstrip("."))
            )
    for pattern in (
        (_ASSIGNED_VALUE_PATTERN, _URL_PASSWORD_PATTERN)
        if _has_assignment_operator(text)
        else ()
    ):
        yield from (
            Span("credential", *match.span(1)) for match in pattern.finditer(text)
        )
    yield from (
        Span("key_block", *match.span()) for match in _KEY_BLOCK_PATTERN.finditer(text)
    )


def _has_assignment_operator(text: str) -> bool:
    return "=" in text or ":" in text


def _spans_overlap(candidate: Span, secret: Span) -> bool:
    return max(candidate.start, secret.start) < min(candidate.end, secret.end)
