"""Tests for limiting the number of rows per key in skewed data."""

import pytest

from promptmill.operators import hot_keys
from promptmill.operators.hot_keys import limit_per_key
from tests.support.helpers import assert_rows_equal, get_executed_plan

SKEWED_ROWS = [
    *(("hot", n) for n in range(300)),
    *[(None, 7)] * 3,
    ("pair", 2),
    ("pair", 1),
    ("single", 5),
]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_keeps_first_rows_per_key_with_or_without_broadcast(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    limited_df = limit_per_key(
        spark.createDataFrame(SKEWED_ROWS, "key string, n long"), ["key"], ["n"], 2
    )
    assert "hashpartitioning" not in get_executed_plan(limited_df)
    assert_rows_equal(
        limited_df,
        [
            ("hot", 0),
            ("hot", 1),
            (None, 7),
            (None, 7),
            ("pair", 1),
            ("pair", 2),
            ("single", 5),
        ],
    )


def test_returns_input_unchanged_without_hot_keys(spark):
    df = spark.createDataFrame(SKEWED_ROWS, "key string, n long")
    assert limit_per_key(df, ["key"], ["n"], 300) is df
