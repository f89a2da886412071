"""Byte-level BPE encoding and decoding of text columns, with the same results as the ``tokenizers`` library.

Token ids are stored as one binary value per text, in little-endian uint32. Trainers read this format directly, and
Spark can slice, concatenate and hash it without processing individual ids. ``id_list`` converts it to an array.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    take_slices,
    iter_value_chunks,
)
from promptmill.llm.frames import sanitize_text, with_struct_fields
from promptmill.llm.tokens.merges import merge_words
from promptmill.llm.tokens.vocabulary import Vocabulary
from promptmill.llm.tokens.words import WordSplitter

ID_TYPE = np.dtype("<u4")


class Encoder:
    """Encodes batches of texts within a Spark task, applying BPE merges once per distinct word in a batch."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = WordSplitter()
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)) or r"\A(?!)"
        )

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        special_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(text_offsets.tolist(), texts)
            for match in self._special.finditer(text)
        ]
        starts = self._word_starts(joined, text_offsets, special_spans)
        data = np.frombuffer(joined.encode(), np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        words = to_binary_array(
            data, np.append(character_starts[starts], len(data))
        ).dictionary_encode()

        dictionary_token_ids, dictionary_offsets = merge_words(
            self._vocabulary, *from_binary_array(words.dictionary, np.uint8)
        )
        word_indices = words.indices.to_numpy()
        lengths = np.diff(dictionary_offsets)[word_indices]
        special_positions = np.searchsorted(
            starts, [start for start, _ in special_spans]
        )
        lengths[special_positions] = 1
        ids, word_offsets = take_slices(
            dictionary_token_ids.astype(ID_TYPE),
            dictionary_offsets[word_indices],
            lengths,
        )
        ids[word_offsets[special_positions]] = [
            self._vocabulary.special_ids[joined[start:end]]
            for start, end in special_spans
        ]
        return ids, word_offsets[np.searchsorted(starts, text_offsets)]

    def _word_starts(
        self,
        joined: str,
        text_offsets: np.ndarray,
        special_spans: list[tuple[int, int]],
    ) -> np.ndarray:
        """Return word start positions, treating each special token as one word with a text boundary on each side."""
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )
        is_start = self._splitter.word_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)


def decode(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode the texts delimited by ``offsets``. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
    lengths = np.append(np.diff(vocabulary.spelling_bounds), 0)
    ids = np.minimum(ids, len(lengths) - 1)
    data, token_offsets = take_slices(
        vocabulary.spellings, vocabulary.spelling_bounds[ids], lengths[ids]
    )
    byte_strings = to_binary_array(data, token_offsets[offsets]).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without truncation or a shuffle.

    Null and empty texts produce no ids. Special tokens are not added, but any that appear in the text are encoded.
    """

    @F.arrow_udf("binary")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        return (
            to_binary_array(*encoder.encode(texts))
            for texts in iter_value_chunks(batches)
        )

    return df.withColumn("ids", bpe_encode(sanitize_text(text_col)))


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with each row's text, including special tokens. Null ids decode to an empty string."""

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decode(vocabulary, *from_binary_array(pa.array(values), ID_TYPE))
            for values in iter_value_chunks(batches)
        )

    return df.withColumn("decoded", bpe_decode(F.coalesce(ids_col, F.lit(b""))))


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF, so each task uses one Python worker instead of two."""

    @F.arrow_udf("ids binary, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in map(Encoder(vocabulary).encode, iter_value_chunks(batches)):
            yield pa.StructArray.from_arrays(
                [to_binary_array(*encoded), decode(vocabulary, *encoded)],
                ["ids", "decoded"],
            )

    return with_struct_fields(df, bpe_round_trip(sanitize_text(text_col)))


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


def id_list(ids: Column | str) -> Column:
    """Convert binary token ids to an integer array. Null becomes an empty array."""

    @F.arrow_udf("array<int>")
    def unpack_ids(values: pa.Array) -> pa.Array:
        token_ids, offsets = from_binary_array(values, ID_TYPE)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(token_ids, pa.int32())
        )

    return unpack_ids(F.coalesce(ids, F.lit(b"")))
