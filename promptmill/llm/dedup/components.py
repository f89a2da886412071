"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.operators.hot_keys import skew_safe_join
from promptmill.sources.storage import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the ``(high, low)`` edges.

    The root is the smallest node in its component. Large-star and small-star steps alternate until the graph is
    a star forest (Kiveris et al., SoCC 2014). The edge count never grows, and even long chains converge in few
    iterations. No step collects a node's neighbours: minima are pre-aggregated, and the edges of high-degree
    nodes stay distributed across partitions during the join.
    """
    edges = checkpoint(
        edges.filter(F.col("high") > F.col("low")).select("high", "low").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def build_spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one ``(high, low)`` edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    node_stats = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.count("*").alias("degree")
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, ["low"], ["high"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = skew_safe_join(
        edges, _get_min_neighbours(edges), ["high"], ["low"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
