"""Tests for quality metrics and boilerplate line removal."""

import re

import pyarrow.parquet as pq
import pytest

from promptmill.llm import jobs, jobs_sql
from promptmill.llm.filtering import quality
from promptmill.llm.filtering.quality import (
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from tests.llm.support import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.helpers import assert_rows_equal, get_executed_plan, run_sql

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    quality_df = jobs.quality_verdicts(spark, sample_dir)
    columns, rows = run_sql(sample_dir, jobs_sql.QUALITY_VERDICTS_SQL)
    assert quality_df.columns == columns and not re.search(
        "Python|InArrow", get_executed_plan(quality_df)
    )
    assert_rows_equal(quality_df, rows)


def test_computes_metrics_once_and_shuffles_text_only_when_selected(spark):
    documents_df = make_documents_df(spark, [(1, "a")]).checkpoint()
    assert (
        get_executed_plan(filter_by_quality(documents_df)).count("regexp_extract_all")
        == 1
    )
    plan = get_executed_plan(
        assess_quality(documents_df).select("doc_id", "n_words", "kept")
    )
    assert not re.search(r"Project \[(doc_id#\w+, )?text#", plan)


def test_computes_metrics_for_edge_case_texts(spark):
    long_text = make_random_text(1, 60_000)
    cases = {
        None: (0, 0, 0, 0, 0, True, False),
        " \n \n": (0, 0, 0, 0, 0, True, False),
        "a b 😀\v<#>": (3, 7, 3, 0, 0, True, False),
        "a a a a": (4, 4, 0, 0, 4, True, False),
        "a b c\nx\na b c\n\n\nA b c\nx\r": (11, 11, 0, 1, 10, True, False),
        "spam eggs\n" * 30: (60, 240, 0, 29, 60, True, False),
        long_text: (60_000, len(long_text) - 59_999, 0, 0, 0, False, True),
    }
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in cases] * 2)
    )
    assert_rows_equal(
        assess_quality(documents_df).select(METRIC_COLUMNS), [*cases.values()] * 2
    )


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    notice = make_random_text(0, 60)
    boilerplate_rows = [
        (
            n,
            f"Page {n} of  9\n{make_random_text(n, 50)}\n\n{notice.upper() if n % 2 else notice}",
            "a",
        )
        for n in range(1, 5)
    ]
    null_host_rows = [
        (n, f"{make_random_text(n, 50)}\nthe end", None) for n in range(11, 15)
    ]
    low_content_row = (20, f"{notice}\nonly this is mine", "a")
    other_host_row = (21, f"{notice}\npage 1 of 9", "b")
    duplicates = [
        (n, make_random_text(30, 50), "a") for n in (30, 30, 31, 32, 33, None)
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *boilerplate_rows,
                *null_host_rows,
                low_content_row,
                other_host_row,
                *duplicates,
            ],
        )
    )

    filtered_df = filter_by_quality(
        documents_df, rules=QualityRules(max_line_documents=3)
    )
    assert filtered_df.columns == documents_df.columns
    cleaned_rows = [(n, f"{make_random_text(n, 50)}\n", "a") for n in range(1, 5)] + [
        (n, make_random_text(n, 50), None) for n in range(11, 15)
    ]
    passthrough_values = ("mine",) * (len(documents_df.columns) - 3)
    assert_rows_equal(
        filtered_df,
        [
            row + passthrough_values
            for row in [*cleaned_rows, other_host_row, *duplicates]
        ],
    )


def test_keeps_lines_within_max_line_share_on_large_host(spark):
    documents_df = make_documents_df(
        spark,
        [(n, make_random_text(n, 50) + "\nsee also" * (n < 4), "a") for n in range(10)],
    )
    quality_df = assess_quality(
        documents_df, rules=QualityRules(max_line_documents=3, max_line_share=0.4)
    )
    assert_rows_equal(quality_df.select("n_removed_lines").distinct(), [(0,)])


def test_removes_shared_passage_regardless_of_host_size(spark):
    passage = f"{make_random_text(0, 60)}\n{'語' * 40}"
    content_rows = [
        (n, f"{make_random_text(n, 50)}\n{passage}", "a") for n in range(1, 12)
    ]
    passage_rows = [*content_rows, (12, f"{passage}\nonly this is mine", "a")]
    unrelated_rows = [(n, make_random_text(n, 4), "a") for n in range(100, 15_000)]
    for rows in (passage_rows, passage_rows + unrelated_rows):
        quality_df = assess_quality(make_documents_df(spark, rows)).filter(
            "doc_id < 100"
        )
        assert_rows_equal(
            quality_df.select("doc_id", "n_removed_lines", "kept"),
            [(n, 2, n < 12) for n in range(1, 13)],
        )


@pytest.mark.parametrize("broadcast", [True, False])
def test_keeps_first_valid_document_of_large_near_duplicate_group(
    spark, tmp_path, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(quality, "MAX_BROADCAST_ROWS", 0)
    article = "\n".join(make_random_text(n, 30) for n in range(1000, 1004))
    footer = make_random_text(2000, 9)
    repetitive_row = (0, f"{article}\n{'spam eggs ' * 100}", "a")
    spam_rows = [
        (n, f"{make_random_text(n, 2)}\n{'spam eggs ' * 100}", "a")
        for n in range(600, 612)
    ]
    near_duplicates = [
        (n, f"{article}\n{make_random_text(n, 3)}\n{footer}", "a")
        for n in range(1, 300)
    ]
    unique_rows = [
        (n, f"{make_random_text(n, 60)}\n{footer}", "a") for n in range(500, 512)
    ]
    documents_df = make_documents_df(
        spark, [repetitive_row, *spam_rows, *near_duplicates, *unique_rows]
    )

    expected = [
        (1, f"{article}\n{make_random_text(1, 3)}", "a"),
        *((n, make_random_text(n, 60), "a") for n in range(500, 512)),
    ]
    assert_rows_equal(filter_by_quality(documents_df), expected)
    pq.write_table(documents_df.toArrow(), tmp_path / "documents.parquet")
    assert_rows_equal(
        jobs.quality_verdicts(spark, str(tmp_path)),
        run_sql(str(tmp_path), jobs_sql.QUALITY_VERDICTS_SQL)[1],
    )
