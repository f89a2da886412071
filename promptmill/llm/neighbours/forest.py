"""Random projection trees over L2-normalised vectors (Dasgupta and Freund, STOC 2008)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from promptmill.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in which level ``l`` of tree ``t`` splits along ``directions[t, l]``.

    Node 1 is the root, and node ``n`` splits at ``thresholds[t, n]`` into children ``2n`` and ``2n + 1``.
    Leaf ids are unique across the forest and assigned tree by tree.

    Each group of ``trees_per_trunk`` consecutive trees shares a trunk: the splits above the last ``own_levels``
    levels. A vector's leaves in those trees all fall under the same branch of the trunk, so the group needs
    only one copy of the vector.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    trees_per_trunk: int
    own_levels: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_trees: int,
        depth: int,
        trees_per_trunk: int = 1,
        own_levels: int = 0,
        seed: int = 0,
    ) -> "Forest":
        """Draw random directions and split each node at the median projection of its sample rows."""
        directions = np.random.default_rng(seed).normal(
            size=(n_trees, depth, sample.shape[1])
        )
        n_shared = max(depth - own_levels, 0)
        directions[:, :n_shared] = directions[
            np.arange(n_trees) // trees_per_trunk, :n_shared
        ]
        forest = cls(
            _l2_normalise(directions),
            np.zeros((n_trees, 2**depth)),
            trees_per_trunk,
            depth - n_shared,
        )
        for thresholds, projections in zip(
            forest.thresholds, forest.project(sample).transpose(1, 2, 0)
        ):
            nodes = np.ones(len(sample), np.int64)
            for values in projections:
                unique_nodes, counts = np.unique(nodes, return_counts=True)
                ordered = values[np.lexsort((values, nodes))]
                starts = lengths_to_offsets(counts)[:-1]
                thresholds[unique_nodes] = (
                    ordered[starts + (counts - 1) // 2] + ordered[starts + counts // 2]
                ) / 2
                nodes = 2 * nodes + (values > thresholds[nodes])
        return forest

    @property
    def n_trees(self) -> int:
        return len(self.thresholds)

    @property
    def leaves_per_tree(self) -> int:
        return self.thresholds.shape[1]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project the normalised vectors onto every split direction, giving shape ``(n_rows, n_trees, depth)``."""
        return np.tensordot(_l2_normalise(vectors), self.directions, (1, 2))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        trees = np.arange(self.n_trees)
        nodes = np.ones((len(vectors), self.n_trees), np.int64)
        for projections in self.project(vectors).transpose(2, 0, 1):
            nodes = 2 * nodes + (projections > self.thresholds[trees, nodes])
        return nodes + (trees - 1) * self.leaves_per_tree

    def branches(self, leaves: np.ndarray) -> np.ndarray:
        """Map each leaf id to the forest-wide id of the trunk branch that contains it."""
        trees, leaf_offsets = np.divmod(leaves, self.leaves_per_tree)
        return (
            trees // self.trees_per_trunk * self.leaves_per_tree + leaf_offsets
        ) >> self.own_levels

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, nearest to the query first, using a priority queue shared by all trees.

        A subtree's cost is the sum of the squared margins of the splits that separate it from the query.
        """
        projections = self.project(query[None])[0].tolist()
        leaves_per_tree = self.leaves_per_tree
        thresholds = list(map(memoryview, self.thresholds))
        queue = [(0.0, tree, 1) for tree in range(self.n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = (
                    projections[tree][node.bit_length() - 1] - thresholds[tree][node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
