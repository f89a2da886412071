"""Running top-k hits for a single task's queries, updated as index vectors are scanned."""

import numpy as np

from promptmill.functions.scores import SCORE_DECIMALS
from promptmill.operators.retrieval.matrices import pair_cosines, normalize_rows

# Scores that differ by more than this cannot tie after rounding.
TIE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS

_SCORE_SCALE = 10**SCORE_DECIMALS

# Each hit is packed into one integer that sorts best first: rounded cosine distance (high bits), row index (low bits).
_ROW_BITS = 40
_EMPTY_SLOT = np.iinfo(np.int64).max

# Above this fraction of all pairs, one matrix multiplication is cheaper than scoring pairs individually.
_DENSITY_THRESHOLD = 1 / 16


class TopKBuffer:
    """Tracks each query's top ``k`` index rows and the score thresholds (``floors``) that new hits must reach.

    Ties are broken by the smaller row index.
    """

    def __init__(self, queries: np.ndarray, k: int):
        self._queries, self._k = queries, k
        self._hits = np.full((len(queries), k), _EMPTY_SLOT)
        self.floors = np.full(len(queries), -np.inf)

    def offer(
        self,
        query_idx: np.ndarray,
        candidates: np.ndarray,
        row_idx: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Score the query-candidate pairs selected by ``mask`` in double precision and update the top ``k``.

        ``row_idx`` holds the row index of each candidate vector.
        """
        mask_rows, mask_cols = np.divmod(np.flatnonzero(mask), len(row_idx))
        if len(mask_rows) > _DENSITY_THRESHOLD * mask.size:
            scores = (
                normalize_rows(self._queries[query_idx]) @ normalize_rows(candidates).T
            )[mask]
        else:
            scores = pair_cosines(
                self._queries, query_idx[mask_rows], candidates, mask_cols
            )
        distances = _SCORE_SCALE - np.floor(scores * _SCORE_SCALE + 0.5).astype(
            np.int64
        )
        slots = (
            self._k
            + np.arange(len(mask_rows))
            - mask_rows.searchsorted(np.arange(len(query_idx)))[mask_rows]
        )
        hits = np.full((len(query_idx), slots.max(initial=self._k) + 1), _EMPTY_SLOT)
        hits[:, : self._k], hits[mask_rows, slots] = (
            self._hits[query_idx],
            distances << _ROW_BITS | row_idx[mask_cols],
        )
        self._hits[query_idx] = top_k = np.sort(hits)[:, : self._k]
        self.raise_floors(
            query_idx,
            np.where(
                top_k[:, -1] == _EMPTY_SLOT,
                -np.inf,
                1 - (top_k[:, -1] >> _ROW_BITS) / _SCORE_SCALE,
            ),
        )

    def raise_floors(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        """Tighten the given queries' thresholds using scores that at least ``k`` index vectors are known to reach."""
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], scores - TIE_TOLERANCE
        )

    def holds(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return whether each row in ``row_idx`` is among the corresponding query's current hits."""
        return (_unpack_row_index(self._hits[query_idx]) == row_idx[:, None]).any(
            axis=1
        )

    def pairs(self, first_row: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the hits whose row index is at least ``first_row``."""
        mask = (self._hits != _EMPTY_SLOT) & (
            _unpack_row_index(self._hits) >= first_row
        )
        return mask.nonzero()[0], _unpack_row_index(self._hits[mask])


def _unpack_row_index(hits: np.ndarray) -> np.ndarray:
    return hits & ((1 << _ROW_BITS) - 1)
