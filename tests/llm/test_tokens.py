"""Tests for BPE against the tokenizers library, and exact round-trip tests for sequence packing."""

import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from promptmill.llm import jobs
from promptmill.llm.tokens.bpe import Encoder, decode, decode_ids, encode_texts, id_list
from promptmill.llm.tokens.differencing import partition_by_differencing, pack_windows
from promptmill.llm.tokens.packing import (
    PackingRules,
    assemble_sequences,
    pack_documents,
    plan_sequences,
)
from promptmill.llm.tokens.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.support import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.helpers import assert_rows_equal, records, collect_rows

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
LIBRARY = Tokenizer.from_file(str(TOKENIZER_FILE))
VOCABULARY = load_vocabulary()
ENCODER = Encoder(VOCABULARY)
FRAGMENTS = [
    *"aab1.'stm \n\té日😀 \x1c\x85　\0",
    "  ",
    "'ll",
    "'re",
    "'S",
    "<|endoftext|>",
    "<|",
]


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(texts):
    ids, offsets = ENCODER.encode(texts)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )
    assert decode(VOCABULARY, ids, offsets).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(ids):
    decoded = decode(VOCABULARY, np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [LIBRARY.decode(ids, skip_special_tokens=False)]


def test_round_trip_job_matches_reference_tokenizer(spark, sample_dir):
    def compute_digests(text: str) -> tuple:
        ids = library_ids(text)
        return (
            len(ids),
            hashlib.sha256(as_bytes(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in records(sample_dir, "documents")
    ]
    assert_rows_equal(jobs.token_round_trips(spark, sample_dir), expected)


def test_edge_case_texts_and_very_long_words_round_trip(spark):
    texts = [
        None,
        "",
        "a" * 50_001,
        " " * 9999,
        "".join(random.Random(1).choices("etaoin", k=50_000)),
    ] * 2
    encoded_df = encode_texts(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in texts])
        ),
        VOCABULARY,
    )
    result_df = decode_ids(encoded_df, VOCABULARY).select("decoded", id_list("ids"))
    assert_rows_equal(result_df, [(text or "", library_ids(text)) for text in texts])


def test_rejects_unsupported_tokenizers(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(
            json.loads(TOKENIZER_FILE.read_text()) | {"normalizer": {"type": "NFC"}}
        )
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_differencing_matches_textbook_partitions():
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]
    assert (
        len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
        and len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=40), st.integers(1, 40))
def test_packing_plan_assigns_every_token_within_capacity(doc_tokens, capacity):
    sequences = plan_sequences(doc_tokens, PackingRules(capacity))
    assert all(
        0 < sum(token_counts.values()) <= capacity and all(token_counts.values())
        for token_counts in sequences
    )
    assert sum(map(Counter, sequences), Counter()) == dict(enumerate(doc_tokens))


def test_documents_are_split_further_only_to_reduce_padding():
    assert len(plan_sequences([600] * 512, PackingRules())) <= 303
    assert sum(map(len, plan_sequences([600, 424] * 100, PackingRules()))) == 200


def test_packed_pieces_cover_every_document_with_little_padding(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 0]
        for row in records(sample_dir, "documents")
    }
    pieces = collect_rows(jobs.packed_pieces(spark, sample_dir))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (
            doc_offsets[doc_id],
            len(ids_by_doc[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            as_bytes(ids_by_doc[doc_id][start : start + length])
        )
        doc_offsets[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*piece[-2:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) >= 0.985 * 1024 * len(sequence_lengths)


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, make_random_text(1, 3000)),
        *[(5, "the same row")] * 60,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    rules = PackingRules(24, bundle_bytes=500)
    pieces_df = pack_documents(documents_df, VOCABULARY, rules=rules)
    assert_rows_equal(
        pieces_df,
        collect_rows(
            pack_documents(documents_df.repartition(5), VOCABULARY, rules=rules)
        ),
    )

    token_counts = Counter()
    sequences_df = assemble_sequences(pieces_df, 24, pad_id=7).select(
        "n_tokens", "piece_lengths", id_list("ids")
    )
    for n_tokens, lengths, ids in collect_rows(sequences_df):
        assert sum(lengths) == n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (24 - n_tokens)
        )
        token_counts.update(ids[:n_tokens])
    assert token_counts == Counter(
        token for _, text in rows for token in [*library_ids(text), 0]
    )
