"""Regex rules and candidate patterns for personal data. All searches run in time linear in the text length."""

import re
import string
from collections import deque
from collections.abc import Iterator

from promptmill.llm.sensitive.detection import Span

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "national_id", "iban", "birth_date", "address", "name")

_DIGIT_PATTERN = re.compile("[0-9]")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_EMAIL_HOST_PATTERN = re.compile(
    r"(?:@|\[at\] ?|\(at\) ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)
_LOCAL_PART_PATTERN = re.compile(r"[\w.%+-]++ ?\Z")
_MAX_LOCAL_PART_CHARS = 65
_NUMBER_PATTERN = re.compile(r"[+(0-9](?:[0-9)]|[(./-](?=[0-9(]))*+")
_MAX_CONSECUTIVE_NUMBERS = 6
_NUMERIC_PATTERNS = {
    "card": re.compile("[0-9](?:[ .-]?[0-9]){11,18}"),
    "phone": re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"),
    "national_id": re.compile("[0-9]{3}([ -]?)[0-9]{2}\\1[0-9]{4}"),
    "birth_date": re.compile(
        "[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4}"
    ),
}
_ALPHANUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![\w:])[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"),
    "iban": re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
    "address": re.compile(
        r"[0-9][0-9]{0,4} (?:[A-Z]\w{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Way)\b"
    ),
}
_NAME_PATTERN = re.compile(
    r"(?:Mrs?\.?|Ms\.?|Mx\.?|Dr\.?|Prof\.?|Dear|Name:|name is) ([A-Z]\w{1,20}(?: [A-Z]\w{1,20})?)"
)


def rule_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation. Rejected matches are not retried.

    The rules cover emails of the form ``local@host.domain``; IPv4 addresses with octets up to 255; card numbers
    of 12 to 19 digits, optionally separated by single spaces or hyphens, that pass the Luhn check; and phone
    numbers written as ``+`` and 9 to 15 digits, with optional spaces, parentheses, dots and hyphens.
    """
    yield from _find_emails(text)
    if not _DIGIT_PATTERN.search(text):
        return
    for match in _IP_PATTERN.finditer(text):
        if all(
            len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
            for octet in match[0].split(".")
        ):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if 12 <= len(_DIGIT_PATTERN.findall(match[0])) <= 19 and passes_luhn(match[0]):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15:
            yield Span("phone", *match.span())


def proposals(text: str) -> Iterator[Span]:
    """Yield candidate spans that resemble personal data. They may overlap, and most are false positives."""
    for match in (
        _EMAIL_HOST_PATTERN.finditer(text)
        if "@" in text or "at]" in text or "at)" in text
        else ()
    ):
        if local_part := _LOCAL_PART_PATTERN.search(
            text, max(match.start() - _MAX_LOCAL_PART_CHARS, 0), match.start()
        ):
            yield Span("email", local_part.start(), match.end())
    yield from (Span("name", *match.span(1)) for match in _NAME_PATTERN.finditer(text))
    if not _DIGIT_PATTERN.search(text):
        return
    for bounds in _find_number_sequences(text):
        yield from (
            Span(kind, *bounds)
            for kind, pattern in _NUMERIC_PATTERNS.items()
            if pattern.fullmatch(text, *bounds)
        )
    for kind, pattern in _ALPHANUMERIC_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def passes_luhn(number: str) -> bool:
    digits = list(map(int, reversed(_DIGIT_PATTERN.findall(number))))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain, to avoid retrying the local part at every letter of a word."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield Span("email", start, domain.end())


def _find_number_sequences(text: str) -> Iterator[tuple[int, int]]:
    """Yield the bounds of every short run of numbers separated by single spaces.

    Partial runs are included because two distinct values may be adjacent.
    """
    starts = deque(maxlen=_MAX_CONSECUTIVE_NUMBERS)
    previous_end = 0
    for match in _NUMBER_PATTERN.finditer(text):
        if text[previous_end : match.start()] != " ":
            starts.clear()
        starts.append(match.start())
        previous_end = match.end()
        end = match.start() + len(match[0].rstrip(")"))
        for start in starts:
            has_unclosed_paren = text[start] == "(" and text.count(
                "(", start, end
            ) > text.count(")", start, end)
            yield start + has_unclosed_paren, end
