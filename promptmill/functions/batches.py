"""Split a batch of texts into size-bounded slices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts use many times their raw size in memory once converted to Python strings, words or chunks.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, min_rows: int = 1) -> Iterator[list[str | None]]:
    """Yield the texts in order, in lists of up to ``SLICE_BYTES`` bytes or ``min_rows`` rows, whichever is larger."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    start = 0
    while start < len(texts):
        end = max(
            start + min_rows,
            int(offsets.searchsorted(offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield texts[start:end].to_pylist()
        start = end
    # Python workers are reused across stages and would otherwise retain the buffers of their largest batch.
    pa.default_memory_pool().release_unused()
