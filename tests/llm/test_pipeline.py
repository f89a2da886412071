"""End-to-end pipeline tests and empty-input tests for every job. All texts and addresses are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from promptmill.cli import find_jobs
from promptmill.llm import jobs
from promptmill.llm.tokens.bpe import decode
from promptmill.llm.tokens.vocabulary import load_vocabulary
from promptmill.sources.stored import StoredTable
from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support.helpers import collect_rows, running_ahead

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JOBS = [*find_jobs([jobs]).values(), corpus_pipeline.run]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: make_random_text(n, 80) for n in range(12)}
    long_text = make_random_text(20, 4000)
    rows = [
        *((n, f"{text}\nShare this page") for n, text in clean_texts.items()),
        *[
            (20, long_text),
            (21, f"{long_text} indeed"),
            (22, long_text.upper()),
            (20, long_text),
        ],
        *[(30, None), (31, ""), (32, "too short"), (33, "again and " * 50)],
        *[
            (40, f"{make_random_text(40, 60)} kim@mail.example"),
            (None, make_random_text(41, 60)),
        ],
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )

    stage_tables = [
        StoredTable(spark, f"{tmp_path}/out/{name}").read().toArrow()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [len(table) for table in stage_tables] == [18, 15, 15]
    assert all(table.column_names == documents_df.columns for table in stage_tables)
    assert all(
        row["n_chars"] == len(row["text"])
        for table in stage_tables
        for row in table.to_pylist()
    )

    expected = clean_texts | {
        20: long_text,
        40: f"{make_random_text(40, 60)} [EMAIL]",
        None: make_random_text(41, 60),
    }
    vocabulary = load_vocabulary()
    assert {piece.doc_id for piece in pieces} == expected.keys()
    for doc_id, text in expected.items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids[-1] == 0 and decode(
            vocabulary, ids, np.array([0, len(ids) - 1])
        ).to_pylist() == [text]


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, sample_dir, monkeypatch
):
    def uppercase_text(spark, docs, sf_dir):
        started_stages.append("shout")
        return docs.selectExpr("upper(text) AS text")

    def run_pipeline(expression: str, data_dir: str = str(tmp_path)):
        last_stage = (
            "last",
            lambda spark, docs, sf_dir: docs.selectExpr(
                f"string({expression}) AS text"
            ),
        )
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("shout", uppercase_text), last_stage]
        )
        return collect_rows(corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out"))

    started_stages = []
    spark.sql("SELECT 'ab' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="cut short"):
        run_pipeline("raise_error('cut short')")
    assert run_pipeline("reverse(text)") == [("BA",)] and started_stages == ["shout"]
    with pytest.raises(ValueError, match="was built from"):
        run_pipeline("text", sample_dir)


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "embeddings", "conversations"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    with running_ahead(
        lambda job: collect_rows(job(spark, str(folder))), JOBS
    ) as results:
        yield results


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(result_of, job):
    assert result_of(job) == []
