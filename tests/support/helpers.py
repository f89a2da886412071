"""Helpers for comparing results, inspecting query plans and recording model calls."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession

from promptmill.models.calls import CallLimits
from promptmill.models.chat import ChatModel
from promptmill.models.embedders import Embedder
from promptmill.models.offline import HASHING_EMBEDDER


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect(config={"threads": 4}) as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}\nnot {expected_row!r:.600}"
    assert len(actual) == len(expected), f"got {len(actual)} rows, not {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


@contextmanager
def running_ahead(run: Callable, jobs: Iterable, width: int = 4) -> Iterator[Callable]:
    """Yield a wrapper around ``run`` that prefetches the results of upcoming jobs in a thread pool.

    Jobs on small tables spend most of their time waiting, so running them concurrently saves time.
    """
    jobs, futures = list(jobs), {}

    def get_result(job):
        for upcoming_job in jobs[jobs.index(job) :][:width]:
            if upcoming_job not in futures:
                futures[upcoming_job] = pool.submit(run, upcoming_job)
        return futures[job].result()

    with ThreadPoolExecutor(width) as pool:
        yield get_result


class _ListAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return []

    def addInPlace(self, left, right):
        left.extend(right)
        return left


def bracket(prompt: str) -> str:
    """Return the prompt in brackets as a fake reply, or raise ``OSError`` if it contains FAIL."""
    if "FAIL" in prompt:
        raise OSError("refused")
    return f"[{prompt}]"


def make_recording_model(
    spark: SparkSession, reply_fn: Callable[[str], str] = bracket, **limits
):
    """Return a fake chat model and an accumulator that records its requests."""
    requests = spark.sparkContext.accumulator([], _ListAccumulatorParam())

    def send(request):
        requests.add([request._asdict()])
        return reply_fn(request.prompt)

    return (
        ChatModel(
            lambda: send,
            CallLimits(**{"max_attempts": 1, "backoff_seconds": 0, **limits}),
        ),
        requests,
    )


def make_recording_embedder(spark: SparkSession):
    """Return a hashing embedder and an accumulator that records its input texts."""
    recorded_texts = spark.sparkContext.accumulator([], _ListAccumulatorParam())
    embed = HASHING_EMBEDDER.connect()

    def send(texts):
        recorded_texts.add(list(texts))
        return embed(texts)

    return (
        Embedder(HASHING_EMBEDDER.name, HASHING_EMBEDDER.dimension, lambda: send),
        recorded_texts,
    )


def _sort_key(row: tuple) -> list:
    return [str(value) for value in row if not isinstance(value, float | list | dict)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right) and all(map(_values_equal, left, right))
        )
    return left == right
