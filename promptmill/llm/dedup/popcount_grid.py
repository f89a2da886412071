"""Match 64-bit fingerprints within a small Hamming distance, using a range join on per-segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment popcounts. A bit
flip changes one coordinate by at most one, so the Manhattan distance between two points is a lower bound on the
Hamming distance. Points are joined on grid cells, filtered by that bound, then verified by exact Hamming distance.

A single grid would require probing thousands of neighbouring cells. Instead, the axes are grouped, with one grid
for each way to leave ``max_distance`` groups undivided. Points within range differ in at most that many groups,
so they share a cell in at least one grid and there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmill.llm.batches import get_run_offsets, rebatch_by_key
from promptmill.llm.dedup.components import build_spanning_stars
from promptmill.operators.hot_keys import skew_safe_join, repartition_for_compute

FINGERPRINT_BITS = 64
# Approximate cost of shuffling and sorting one point, measured in pairwise comparisons.
_PAIRS_PER_SHUFFLED_POINT = 100


@dataclass(frozen=True)
class PopcountGrid:
    """Grid configuration for the range join. Only ``max_distance`` affects which fingerprints are connected.

    The defaults give 20 grids, and two unrelated fingerprints share a cell in a given grid with a probability of
    about 1 in 6 million. Increasing ``divided_groups`` gives more grids with sparser cells, which pays off at
    billions of points. Cells with more than ``block_rows`` points are split into blocks, and each pair of blocks
    is compared in a separate tile.
    """

    max_distance: int = 3
    segment_bits: int = 2
    divided_groups: int = 3
    block_rows: int = 1024

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if (
            not 0
            <= self.max_distance
            < self.max_distance + self.divided_groups
            <= FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "There must be a segment for each of the max_distance + divided_groups groups"
            )

    def sized_for(self, n_points: int) -> "PopcountGrid":
        """Return a copy with ``divided_groups`` raised as needed to minimize cost for ``n_points`` random points."""
        group_counts = range(
            self.divided_groups,
            FINGERPRINT_BITS // self.segment_bits - self.max_distance + 1,
        )
        return min(
            (replace(self, divided_groups=n) for n in group_counts),
            key=lambda grid: grid.cost_per_point(n_points),
        )

    def cost_per_point(self, n_points: int) -> float:
        """Estimate the per-point cost, in comparisons, of joining ``n_points`` random points."""
        n_groups = self.max_distance + self.divided_groups
        p_same_coordinate = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        p_same_cell = p_same_coordinate ** (
            FINGERPRINT_BITS / self.segment_bits * self.divided_groups / n_groups
        )
        return comb(n_groups, self.max_distance) * (
            _PAIRS_PER_SHUFFLED_POINT + n_points * p_same_cell / 2
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``(high, low)`` edges between distinct ``fingerprint`` values.

        The edges form the same connected components as the full set of pairs within ``max_distance``.
        """
        points = fingerprints.select(
            "fingerprint", self.point(F.col("fingerprint")).alias("point")
        )
        cell_points = points.withColumn("cell", F.explode(self._cells(F.col("point"))))
        tiles = repartition_for_compute(
            self._tiles(cell_points), ["tile"]
        ).sortWithinPartitions("tile")
        return tiles.mapInArrow(self._link_tiles, "high long, low long")

    def point(self, fingerprint: Column) -> Column:
        """Encode each segment's popcount in unary, so the popcount of two points' XOR is their Manhattan distance."""
        coordinates = []
        for shift in range(0, FINGERPRINT_BITS, self.segment_bits):
            popcount = F.bit_count(
                F.shiftrightunsigned(fingerprint, shift).bitwiseAND(
                    2**self.segment_bits - 1
                )
            )
            unary = F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1
            coordinates.append(F.shiftleft(unary, shift))
        return reduce(lambda left, right: left.bitwiseOR(right), coordinates)

    def _cells(self, point: Column) -> Column:
        """Return the point's cell hash in each grid. Hash collisions only produce extra candidate pairs."""
        n_groups = self.max_distance + self.divided_groups
        cells = []
        for grid_id, group_ids in enumerate(
            combinations(range(n_groups), self.divided_groups)
        ):
            mask = sum(
                1 << bit
                for bit in range(FINGERPRINT_BITS)
                if bit // self.segment_bits % n_groups in group_ids
            )
            cells.append(
                F.xxhash64(
                    F.lit(grid_id),
                    point.bitwiseAND(int(np.uint64(mask).view(np.int64))),
                )
            )
        return F.array(*cells)

    def _tiles(self, cell_points: DataFrame) -> DataFrame:
        block_counts = cell_points.groupBy("cell").agg(
            F.ceil(F.count("*") / self.block_rows).alias("n_blocks")
        )
        n_blocks = F.coalesce("n_blocks", F.lit(1))
        replicated_df = skew_safe_join(
            cell_points, block_counts.filter("n_blocks > 1"), ["cell"], ["fingerprint"]
        ).select(
            "*",
            F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("partner"),
        )
        tile = F.xxhash64(
            "cell", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return replicated_df.select(tile.alias("tile"), "point", "fingerprint")

    def _link_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            fingerprints = batch["fingerprint"].to_numpy()
            left_idx, right_idx = self._within_manhattan_range(
                batch["tile"].to_numpy(), batch["point"].to_numpy()
            )
            left = fingerprints[left_idx]
            right = fingerprints[right_idx]
            is_match = _hamming_distance(left, right) <= self.max_distance
            yield pa.record_batch(
                list(build_spanning_stars(left[is_match], right[is_match])),
                names=["high", "low"],
            )

    def _within_manhattan_range(
        self, tiles: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of each candidate pair. Vectorized across all tiles, one row offset at a time."""
        offsets = get_run_offsets(tiles)
        row_idx = np.arange(len(tiles))
        remaining_in_tile = np.repeat(offsets[1:], np.diff(offsets)) - row_idx - 1
        candidates = [np.empty((2, 0), np.int64)]
        for step in range(1, remaining_in_tile.max() + 1):
            row_idx = row_idx[remaining_in_tile[row_idx] >= step]
            candidate_idx = row_idx[
                _hamming_distance(points[row_idx], points[row_idx + step])
                <= self.max_distance
            ]
            candidates.append(np.stack([candidate_idx, candidate_idx + step]))
        return np.concatenate(candidates, axis=1)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
