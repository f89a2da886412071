"""Tests that every job handles empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from promptmill.cli import find_jobs
from promptmill.plans.corpus import corpus_counts
from tests.support.helpers import collect_rows, running_ahead

JOBS = list(find_jobs().values())


@pytest.fixture(scope="module")
def result_of(spark, awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    with running_ahead(
        lambda job: collect_rows(job(spark, str(data_dir))), JOBS
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(result_of, job):
    assert result_of(job) == ([(0, 0, 0)] if job is corpus_counts else [])
