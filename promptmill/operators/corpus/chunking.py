"""Recursively split documents into chunks of bounded length, preferring the coarsest separator."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.functions.batches import text_slices
from promptmill.functions.columns import require_columns
from promptmill.functions.text import WHITESPACE, strip


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting text into chunks. Lengths are in code points.

    A text is split before each occurrence of the first separator that it contains, and the pieces
    are packed greedily into chunks of at most ``size``. A chunk starts with as many trailing pieces
    of the previous one as fit in ``overlap`` and leave room for a new piece. A piece longer than
    ``size`` is split recursively with the remaining separators, falling back to character boundaries.
    Chunks are stripped of whitespace, and empty ones are dropped.
    """

    size: int = 3000
    overlap: int = 0
    separators: tuple[str, ...] = ("\n\n", "\n", " ")

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"Need 0 <= overlap < size, got overlap {self.overlap} and size {self.size}"
            )

    def chunks_of(self, text: Column) -> Column:
        """Return an array column of the text's chunks. Texts that fit into one chunk never leave the JVM."""
        return _chunk_per_config([self], text)[0]

    def split(self, text: str) -> list[str]:
        """Split a single text into chunks."""
        stripped = (
            chunk.strip(WHITESPACE)
            for chunk in self._pack(text, 0, len(text), self.separators)
        )
        return [chunk for chunk in stripped if chunk]

    def _pack(
        self, text: str, start: int, stop: int, separators: Sequence[str]
    ) -> Iterator[str]:
        separator, remaining_separators = _find_first_separator(
            text, start, stop, separators
        )
        boundaries = _SplitOffsets(text, separator, stop)
        while stop - start > self.size:
            end = boundaries.at_or_before(start + self.size, start)
            next_end = boundaries.at_or_after(end + 1, end)
            if end == start:
                yield from self._pack(text, start, next_end, remaining_separators)
                start = next_end
                continue
            yield text[start:end]
            min_start = max(end - self.overlap, next_end - self.size)
            start = boundaries.at_or_after(min_start, start) if min_start < end else end
        yield text[start:stop]


@dataclass(frozen=True)
class _SplitOffsets:
    """Find split boundaries up to ``stop``. With an empty separator, every offset is a boundary.

    Searches run on demand from an earlier ``known_boundary``, since a list of pieces would be many times the text's size.
    """

    text: str
    separator: str
    stop: int

    def at_or_before(self, offset: int, known_boundary: int) -> int:
        sep_len = len(self.separator)
        while (
            pos := self.text.rfind(
                self.separator, known_boundary, min(offset + sep_len, self.stop)
            )
        ) > known_boundary:
            if self._starts_piece(pos, known_boundary):
                return pos
            offset = pos - 1
        return known_boundary

    def at_or_after(self, offset: int, known_boundary: int) -> int:
        while (pos := self.text.find(self.separator, offset, self.stop)) >= 0:
            if self._starts_piece(pos, known_boundary):
                return pos
            offset = pos + 1
        return self.stop

    def _starts_piece(self, pos: int, known_boundary: int) -> bool:
        """Check if a match is a boundary. Overlapping matches, as in three newlines, are resolved left to right."""
        if len(self.separator) <= 1:
            return True
        end = pos + len(self.separator)
        return self.text.count(self.separator, known_boundary, end) > self.text.count(
            self.separator, known_boundary, end - 1
        )


def _chunk_per_config(configs: Sequence[ChunkingConfig], text: Column) -> Column:
    """Return one array of chunks per config. The text is sent to a Python worker only once for all configs."""

    @F.arrow_udf("array<array<string>>")
    def split_long_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chain.from_iterable(map(text_slices, batches)):
            chunks = [
                None if text is None else [config.split(text) for config in configs]
                for text in texts
            ]
            yield pa.array(chunks, pa.list_(pa.list_(pa.string())))

    single_chunk = F.array_remove(F.array(strip(F.coalesce(text, F.lit("")))), "")
    is_long = F.length(text) > min(config.size for config in configs)
    return F.coalesce(
        split_long_text(F.when(is_long, text)),
        F.array_repeat(single_chunk, len(configs)),
    )


def _find_first_separator(
    text: str, start: int, stop: int, separators: Sequence[str]
) -> tuple[str, Sequence[str]]:
    """Return the first of ``separators`` found in ``text[start:stop]`` (empty if none) and the remaining ones."""
    for index, separator in enumerate(separators):
        if separator and text.find(separator, start, stop) >= 0:
            return separator, separators[index + 1 :]
    return "", ()


def chunk_documents(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig(), keep_empty: bool = False
) -> DataFrame:
    """Explode ``page_content`` into one row per chunk with a 0-based ``chunk_no``, preserving other columns.

    With ``keep_empty``, a document without chunks keeps one row in which both columns are null.
    """
    require_columns(docs, ["page_content"])
    explode = F.posexplode_outer if keep_empty else F.posexplode
    # Exploding a named column would make Spark add a non-empty filter that chunks every text a second time.
    chunks = explode(config.chunks_of(F.col("_text"))).alias("chunk_no", "page_content")
    return (
        docs.withColumnRenamed("page_content", "_text")
        .select("*", chunks)
        .drop("_text")
    )


def chunk_by_sizes(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the rows of ``chunk_documents`` for each distinct ``chunk_size``, using a single scan."""
    require_columns(docs, ["page_content"])
    distinct_sizes = sorted(set(sizes))

    def enumerate_chunks(size: Column, chunks: Column) -> Column:
        def build_chunk_struct(chunk: Column, index: Column) -> Column:
            return F.struct(
                size.alias("chunk_size"),
                index.alias("chunk_no"),
                chunk.alias("page_content"),
            )

        return F.transform(chunks, build_chunk_struct)

    chunks_by_size = _chunk_per_config(
        [ChunkingConfig(size) for size in distinct_sizes], F.col("_text")
    )
    chunks = F.inline(
        F.flatten(F.zip_with(F.lit(distinct_sizes), chunks_by_size, enumerate_chunks))
    )
    return (
        docs.withColumnRenamed("page_content", "_text")
        .select("*", chunks)
        .drop("_text")
    )


def corpus_counts(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row with ``n_documents``, ``n_chunks`` and ``n_without_chunks``, using a single scan."""
    chunk_counts = docs.select(
        F.size(config.chunks_of(F.col("page_content"))).alias("n_chunks")
    )
    return chunk_counts.agg(
        F.count("*").alias("n_documents"),
        F.coalesce(F.sum("n_chunks"), F.lit(0)).alias("n_chunks"),
        F.count_if(F.col("n_chunks") == 0).alias("n_without_chunks"),
    )
