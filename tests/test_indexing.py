"""Tests for embedding text and for building and refreshing persisted indexes."""

from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from promptmill.functions import batches
from promptmill.models.offline import HASHING_EMBEDDER, create_hashing_embedder
from promptmill.operators.retrieval.embedding import embed_texts
from promptmill.operators.retrieval.indexing import (
    ChunkIndex,
    IndexSource,
    build_index,
    index_tables,
)
from promptmill.operators.retrieval.search import similarity_search
from promptmill.plans import text_search
from tests.support import plain
from tests.support.helpers import (
    assert_rows_equal,
    bracket,
    list_files,
    make_recording_embedder,
    make_recording_model,
)

FAILING_EMBEDDER = replace(
    HASHING_EMBEDDER, connect=lambda: lambda _texts: bracket("FAIL")
)


def make_docs_df(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "id bigint, page_content string"
    )


def make_edits_df(spark, *edits):
    return spark.createDataFrame(
        list(edits), "id bigint, revision int, deleted boolean, page_content string"
    )


def read_index_contents(index: ChunkIndex):
    return index.vectors().frame.select("id", "revision", "page_content")


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aΣİß_1½ ́ .'\n\x1c")))
def test_hashing_embedder_matches_reference(texts):
    assert HASHING_EMBEDDER.connect()(texts).tolist() == [
        plain.embedding(text) for text in texts
    ]


def test_null_and_duplicate_texts_are_not_sent_to_embedder(spark):
    embedder, recorded_texts = make_recording_embedder(spark)
    embedded_df = embed_texts(
        make_docs_df(spark, "abc", None, "abc", "?").coalesce(1),
        "page_content",
        embedder,
    )
    expected = [(0, -1.0, 1.0), (1, None, None), (2, -1.0, 1.0), (3, 0.0, 0.0)]
    assert_rows_equal(embedded_df.selectExpr("id", "embedding[152]", "norm"), expected)
    assert recorded_texts.value == ["abc", "?"]


def test_long_texts_are_embedded_in_one_megabyte_batches(spark):
    def embed(texts):
        assert sum(map(len, texts)) <= 1 << 20
        return [[len(text)] for text in texts]

    embedder = replace(HASHING_EMBEDDER, dimension=1, connect=lambda: embed)
    docs_df = spark.range(12, numPartitions=1).selectExpr(
        "id", "repeat('a', 1000000 + int(id)) AS text"
    )
    norms_df = embed_texts(docs_df, "text", embedder).select("id", "norm")
    assert_rows_equal(norms_df, [(key, 1_000_000.0 + key) for key in range(12)])


def test_text_slices_keep_nulls_and_oversized_texts_and_respect_min_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array(["ab", None, "é", "overlong", "c", ""])
    assert list(batches.text_slices(texts)) == [
        ["ab", None, "é"],
        ["overlong"],
        ["c", ""],
    ]
    assert list(batches.text_slices(texts, min_rows=5)) == [
        ["ab", None, "é", "overlong", "c"],
        [""],
    ]
    assert not list(batches.text_slices(texts[:0]))


def test_rebuild_overwrites_index_only_on_success(spark, tmp_path):
    build_index(
        make_docs_df(spark, "old", "older"), ["id"], HASHING_EMBEDDER, str(tmp_path)
    )
    build_index(make_docs_df(spark, "new"), ["id"], HASHING_EMBEDDER, str(tmp_path))
    with pytest.raises(PythonException, match="Embedding failed"):
        build_index(
            make_docs_df(spark, "newest"), ["id"], FAILING_EMBEDDER, str(tmp_path)
        )
    assert_rows_equal(
        read_index_contents(ChunkIndex(spark, str(tmp_path), ["id"], HASHING_EMBEDDER)),
        [(0, None, "new")],
    )


def test_refresh_is_incremental_and_idempotent(spark, tmp_path):
    build_index(
        make_docs_df(spark, "stays", "edited", "withdrawn"),
        ["id"],
        HASHING_EMBEDDER,
        str(tmp_path),
    )
    edits_df = make_edits_df(
        spark,
        (1, 1, False, "first"),
        (1, 2, False, "second"),
        (2, 2, True, "x"),
        (3, 1, False, "new"),
    )
    with pytest.raises(PythonException):
        ChunkIndex(spark, str(tmp_path), ["id"], FAILING_EMBEDDER).refresh(edits_df)

    embedder, recorded_texts = make_recording_embedder(spark)
    index = ChunkIndex(spark, str(tmp_path), ["id"], embedder)
    assert index.refresh(edits_df) == 3
    files = list_files(tmp_path)
    assert (
        index.refresh(
            edits_df.union(make_edits_df(spark, (2, 1, False, "late and older")))
        )
        == 0
    )
    assert list_files(tmp_path) == files
    assert sorted(recorded_texts.value) == ["new", "second"]
    assert_rows_equal(
        read_index_contents(index),
        [(0, None, "stays"), (1, 2, "second"), (3, 1, "new")],
    )


def test_compaction_preserves_revisions_and_rebuild_resets_them(spark, tmp_path):
    index = ChunkIndex(spark, str(tmp_path), ["id"], HASHING_EMBEDDER)
    index.build(make_docs_df(spark, "first", "edited", "withdrawn"))
    index.refresh(make_edits_df(spark, (1, 2, False, "second"), (2, 2, True, None)))
    index.compact()
    assert (
        index.refresh(
            make_edits_df(
                spark,
                (0, 1, False, "newer"),
                (1, 1, False, "older"),
                (2, 1, False, "older"),
            )
        )
        == 1
    )
    assert_rows_equal(read_index_contents(index), [(0, 1, "newer"), (1, 2, "second")])
    index.build(make_docs_df(spark, "afresh"))
    assert_rows_equal(read_index_contents(index), [(0, None, "afresh")])


@pytest.mark.parametrize(
    "other", [create_hashing_embedder(8), replace(HASHING_EMBEDDER, name="other")]
)
def test_rejects_mismatched_embedder(spark, tmp_path, other):
    index = build_index(
        make_docs_df(spark, "text"), ["id"], HASHING_EMBEDDER, str(tmp_path)
    )
    with pytest.raises(ValueError, match="hash256"):
        similarity_search(index, "text", other)
    with pytest.raises(ValueError, match="hash256"):
        ChunkIndex(spark, str(tmp_path), ["id"], other).refresh(make_edits_df(spark))


def test_rejects_duplicate_source_names(spark):
    source = IndexSource("notes", make_docs_df(spark, "text"), "id", "page_content")
    with pytest.raises(ValueError, match="distinct names"):
        index_tables([source, source], HASHING_EMBEDDER)


def test_question_answering_reuses_persisted_index_and_sets_max_tokens(
    spark, awkward_dir, tmp_path
):
    text_search.review_index_build(spark, awkward_dir, str(tmp_path))
    files, (model, requests) = list_files(
        tmp_path / "review_index"
    ), make_recording_model(spark)
    answers_df = text_search.review_question_answering(
        spark, awkward_dir, str(tmp_path), model=model
    )
    assert list_files(tmp_path / "review_index") == files
    assert [request["max_tokens"] for request in requests.value] == [
        128
    ] * answers_df.dropna(subset=["answer"]).count()


def test_rejects_index_built_from_different_corpus(
    spark, awkward_dir, sample_dir, tmp_path
):
    text_search.review_index_build(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="was built from"):
        text_search.review_similarity_search(spark, sample_dir, str(tmp_path))
