"""Tests for rebatching Arrow record batches by key within a task."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from promptmill.llm.batches import rebatch_by_key


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3), max_size=30).map(sorted), st.integers(1, 6))
def test_no_key_spans_two_batches(keys, batch_size):
    table = pa.table({"key": pa.array(keys, pa.int64())})
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert [key for batch in rebatched for key in batch] == keys
    assert all(
        prev_batch[-1] < next_batch[0]
        for prev_batch, next_batch in zip(rebatched, rebatched[1:])
    )
