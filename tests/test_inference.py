"""Tests for model inference: call counts, request options and error handling."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from promptmill.models.offline import DIGEST_MODEL
from promptmill.operators.corpus.chunking import ChunkingConfig
from promptmill.operators.generation.inference import generate, store_replies
from promptmill.operators.generation.resumable import ReplyTable
from promptmill.operators.generation.summaries import (
    tree_summarize,
    summarize_documents,
)
from promptmill.operators.generation.text_tasks import detect_language
from promptmill.plans import prompting
from promptmill.sources.stored import StoredTable
from tests.support import plain
from tests.support.helpers import (
    assert_rows_equal,
    bracket,
    make_recording_model,
    records,
    collect_rows,
)


def make_texts_df(spark, *texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, page_content string"
    )


def shorten(prompt: str) -> str:
    return bracket(prompt.partition(":")[2].strip().replace("\n\n", "+"))


def test_filtering_on_reply_does_not_repeat_model_calls(spark):
    model, requests = make_recording_model(spark)
    replies = generate(
        make_texts_df(spark, "a", "", None),
        "page_content",
        model,
        temperature=0.7,
        max_tokens=5,
    )
    assert_rows_equal(replies.filter(F.length("reply") > 2).select("reply"), [("[a]",)])
    assert_rows_equal(
        [tuple(request.values()) for request in requests.value],
        [("a", 0.7, 5, 1), ("", 0.7, 5, 1)],
    )


@pytest.mark.parametrize("concurrency", [1, 4])
def test_row_failure_is_isolated_stored_and_logged(
    spark, tmp_path, caplog, concurrency
):
    model, requests = make_recording_model(
        spark, max_attempts=2, concurrency=concurrency
    )
    table = StoredTable(spark, str(tmp_path))
    stored = store_replies(
        generate(
            make_texts_df(spark, "a", "FAIL", "b").coalesce(1), "page_content", model
        ),
        table,
    )
    assert_rows_equal(stored, [(0, "a", "[a]"), (1, "FAIL", None), (2, "b", "[b]")])
    assert_rows_equal(
        table.read().select("doc_id", "call_error").dropna(),
        [(1, "reply: OSError: refused")],
    )
    assert len(requests.value) == 4
    assert "failed for 1 of 3 rows" in caplog.text


def test_invalid_text_replies_do_not_affect_other_rows(spark):
    model, _ = make_recording_model(spark, {"half": "cut \ud83d", "fine": "ok"}.get)
    replies = generate(
        make_texts_df(spark, "half", "fine", "none"), "page_content", model
    )
    assert_rows_equal(
        replies.select("reply", F.isnull("call_error")),
        [("cut ?", True), ("ok", True), (None, False)],
    )


def test_retry_counts_match_endpoint_failures(spark, data_dir):
    def get_expected_outcome(question):
        digest = plain.md5(question)
        attempts = 0 if question is None else {"0": 3, "1": 2, "2": 2}.get(digest[0], 1)
        return None if attempts == 3 else digest, attempts, attempts == 3, attempts == 3

    results = [
        (*row[:-1], bool(row[-1]))
        for row in collect_rows(prompting.generate_with_retries(spark, data_dir))
    ]
    questions = records(data_dir, "tutor_questions")
    assert_rows_equal(
        results,
        [
            (row["question_id"], *get_expected_outcome(row["question"]))
            for row in questions
        ],
    )


def test_stop_on_failure_raises_after_retries_are_exhausted(spark, sample_dir):
    with pytest.raises(PythonException, match="failed after 3 attempts"):
        prompting.generate_with_retries(spark, sample_dir, stop_on_failure=True)


def test_language_detection_skips_rows_with_known_language(spark):
    model, requests = make_recording_model(spark, shorten)
    texts = spark.createDataFrame(
        [("hola", None), ("hoi", "Dutch"), (None, None)], "text string, language string"
    )
    detected = detect_language(texts, "text", model, known_col="language").drop(
        "call_error"
    )
    assert_rows_equal(detected, [("hola", "[hola]"), ("hoi", "Dutch"), (None, None)])
    assert len(requests.value) == 1


def test_resume_retries_only_failed_rows(spark, tmp_path):
    table = ReplyTable(spark, str(tmp_path), ["doc_id"])
    prompts = make_texts_df(spark, "a", "FAIL", None).withColumnRenamed(
        "page_content", "prompt"
    )
    table.resume(prompts, make_recording_model(spark)[0])
    table.resume(prompts, make_recording_model(spark, str.lower)[0])
    replies = table.read().select("doc_id", "attempt", "reply", "call_error")
    assert_rows_equal(replies, [(0, 1, "[a]", None), (1, 2, "fail", None)])


def test_changing_model_or_prompt_invalidates_stored_replies(spark, tmp_path):
    def resume_and_read(model, *texts):
        table.resume(
            make_texts_df(spark, *texts).withColumnRenamed("page_content", "prompt"),
            model,
        )
        return table.read().select("doc_id", "reply")

    table, (model, requests) = ReplyTable(
        spark, str(tmp_path), ["doc_id"]
    ), make_recording_model(spark)
    resume_and_read(DIGEST_MODEL, "a", "b", "FAIL")
    assert_rows_equal(
        resume_and_read(model, "a", "b", "FAIL"), [(0, "[a]"), (1, "[b]"), (2, None)]
    )
    assert_rows_equal(
        resume_and_read(model, "a", "c"), [(0, "[a]"), (1, "[c]"), (2, None)]
    )
    assert len(requests.value) == 4


def test_late_failure_preserves_most_replies(spark, tmp_path):
    def fail_after_four_commits(prompt: str) -> str:
        return bracket(
            "FAIL" if len(list(tmp_path.glob("*/*/_SUCCESS"))) >= 4 else prompt
        )

    table = ReplyTable(spark, str(tmp_path), ["id"])
    prompts = spark.range(600).selectExpr("id", "'p' AS prompt")
    with pytest.raises(PythonException, match="refused"):
        table.resume(
            prompts,
            replace(
                make_recording_model(spark, fail_after_four_commits)[0],
                stop_on_failure=True,
            ),
        )
    assert 420 < table.read().count() < 600


def test_long_documents_are_summarized_by_chunk(spark):
    model, requests = make_recording_model(spark, shorten)
    summaries = summarize_documents(
        make_texts_df(spark, "one", "one two one", "one FAIL", None),
        model,
        ChunkingConfig(5),
    )
    error = "chunk_summary: OSError: refused"
    assert_rows_equal(
        summaries,
        [
            (0, 1, "[one]", None),
            (1, 3, "[[one]\n[two]\n[one]]", None),
            (2, 2, None, error),
            (3, 0, None, None),
        ],
    )
    assert len(requests.value) == 7


def test_tree_summarize_calls_once_per_group_and_propagates_failures(spark):
    model, requests = make_recording_model(spark, shorten)
    groups = {"many": "abcde", "one": ["z", None], "bad": ["p", "FAIL", "q"]}
    texts = spark.createDataFrame(
        [
            (key, index**3, text)
            for key, items in groups.items()
            for index, text in enumerate(items)
        ],
        ["key", "at", "t"],
    )
    assert_rows_equal(
        tree_summarize(texts, ["key"], ["at"], "t", model, fan_in=2),
        [
            ("many", "[[[a+b]+[c+d]]+[[e]]]", 5, 3, 6, None),
            ("one", "[z]", 1, 1, 1, None),
            ("bad", None, 3, 2, 2, "summary: OSError: refused"),
        ],
    )
    assert len(requests.value) == 9
