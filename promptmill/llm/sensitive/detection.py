"""Scan and redact text with a detector that combines fixed rules and a trained candidate classifier."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import chunk_by_weight, iter_value_chunks
from promptmill.llm.frames import collect_training_sample, sanitize_text
from promptmill.llm.sensitive.calibration import Calibration

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean, probability: double>>"
_FIELD_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64())
_CANDIDATE_BATCH_SIZE = 2048


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    by_rule: bool
    probability: float


Candidate = tuple[str, Span]
LabelledText = tuple[str, Sequence[Span]]
Scorer = Callable[[Sequence[Candidate]], np.ndarray]


@dataclass(frozen=True)
class Patterns:
    """Span matchers. Matches from ``rules`` are always reported; those from ``proposals`` are classified by a model."""

    kinds: tuple[str, ...]
    rules: Callable[[str], Iterable[Span]]
    proposals: Callable[[str], Iterable[Span]]

    def candidates(self, text: str) -> dict[Span, bool]:
        """Map each candidate span to whether a rule matched it."""
        return dict.fromkeys(self.proposals(text), False) | dict.fromkeys(
            self.rules(text), True
        )


@dataclass(frozen=True)
class Detector:
    patterns: Patterns
    scorer: Scorer
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        patterns: Patterns,
        examples: Sequence[LabelledText],
        is_match: Callable[[Span, Span], bool],
        train_scorer: Callable[[Sequence[Candidate], np.ndarray], Scorer],
        target_recall: float,
    ) -> "Detector":
        """Train the scorer on candidates from 75% of the texts and calibrate on the held-out 25%.

        A candidate is positive if it matches any labelled span in its text according to ``is_match``.
        """
        candidates, labels, is_holdout = [], [], []
        for i, (text, true_spans) in enumerate(examples):
            for span in patterns.candidates(text):
                candidates.append((text, span))
                labels.append(
                    any(is_match(span, true_span) for true_span in true_spans)
                )
                is_holdout.append(i % 4 == 0)
        if len(set(zip(labels, is_holdout))) < 4:
            raise ValueError(
                "Training and calibration each need true and false candidates; label more texts"
            )
        labels = np.array(labels)
        is_holdout = np.array(is_holdout)
        scorer = train_scorer(
            list(compress(candidates, ~is_holdout)), labels[~is_holdout]
        )
        holdout = list(compress(candidates, is_holdout))
        kinds = np.array([span.kind for _, span in holdout])
        return cls(
            patterns,
            scorer,
            Calibration.fit(scorer(holdout), labels[is_holdout], kinds, target_recall),
        )

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by ``patterns.kinds`` order."""
        accepted = [[] for _ in texts]
        indexed_spans = enumerate(map(self.patterns.candidates, texts))
        candidates = (
            (row_idx, span, by_rule)
            for row_idx, spans in indexed_spans
            for span, by_rule in spans.items()
        )
        for chunk in chunk_by_weight(candidates, lambda _: 1, _CANDIDATE_BATCH_SIZE):
            scores = self.scorer([(texts[row_idx], span) for row_idx, span, _ in chunk])
            for (row_idx, span, by_rule), probability in zip(
                chunk, self.calibration.probabilities(scores).tolist()
            ):
                if by_rule or self.calibration.accepts(span.kind, probability):
                    accepted[row_idx].append(Finding(*span, by_rule, probability))
        kind_index = self.patterns.kinds.index
        return [
            sorted(
                _deduplicate_findings(findings),
                key=lambda f: (f.start, kind_index(f.kind), f.end),
            )
            for findings in accepted
        ]


def scan(df: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Add a ``findings`` column by scanning each row's full text, without a shuffle.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and the model's
    ``probability``. Rule matches (``by_rule``) are kept regardless of probability. Model findings are kept only
    if they cover additional characters. Null or empty text has no findings.
    """

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        findings_type = pa.list_(pa.struct(zip(Finding._fields, _FIELD_TYPES)))
        return (
            pa.array(detector.find(texts), findings_type)
            for texts in iter_value_chunks(batches)
        )

    return df.withColumn("findings", find_spans(sanitize_text(text_col)))


def redact(df: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Replace each span that ``scan`` reports with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping findings are merged and use the first one's placeholder. All rows and other columns are
    preserved. Null text becomes an empty string.
    """

    @F.arrow_udf("string")
    def redact_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(_mask_findings, texts, detector.find(texts)), pa.string())
            for texts in iter_value_chunks(batches)
        )

    return df.withColumn(text_col, redact_spans(sanitize_text(text_col)))


def collect_labelled_sample(
    labelled_df: DataFrame, max_texts: int = 20_000
) -> list[LabelledText]:
    """Collect up to ``max_texts`` labelled examples from the ``text`` and ``spans`` columns.

    ``spans`` must be an array of all ground-truth ``(kind, start, end)`` spans in the text.
    """
    rows = collect_training_sample(
        labelled_df.select("text", "spans").dropna(), max_texts
    )
    return [
        (text, [Span(*(span[field] for field in Span._fields)) for span in spans])
        for text, spans in rows
    ]


def _deduplicate_findings(findings: list[Finding]) -> Iterator[Finding]:
    """Yield all rule findings, then model findings longest first, skipping those already fully covered."""
    covered = bytearray(max((finding.end for finding in findings), default=0))
    for finding in sorted(
        findings, key=lambda f: (not f.by_rule, f.start - f.end, -f.probability)
    ):
        if finding.by_rule or covered.find(0, finding.start, finding.end) >= 0:
            covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
            yield finding


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
