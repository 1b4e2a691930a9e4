"""Connected components of large graphs, as Spark joins over written edge tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.common import stored


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links of one block by (node, smallest node it reaches).

    A block of ``n`` nodes thus yields fewer than ``n`` edges, however many of
    its pairs are linked, and connects the same nodes.
    """
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, hub: two bigints).

    ``component`` is the smallest node reachable.  Each round links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones;
    the number of rounds grows with the logarithm of the longest chain.  Hubs
    are joined, never gathered.  Self-links and repeated links are allowed; an
    empty table gives an empty result.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("hub"))
    edges = edges.select(pair("node", "hub").alias("e")).select("e.*").filter("node <> hub").distinct()
    edges = stored(edges, "components")
    for _ in range(max_rounds):
        if _is_forest_of_stars(edges):
            return edges.union(edges.select("hub", "hub").distinct()).toDF("node", "component")
        both = edges.union(edges.select("hub", "node"))
        low = both.groupBy(F.col("node").alias("at")).agg(F.min("hub").alias("low"))
        low = low.select("at", F.least("at", "low").alias("low"))
        large = (
            both.join(low, F.col("node") == F.col("at"))
            .filter("hub > node")
            .select(F.col("hub").alias("node"), F.col("low").alias("hub"))
            .distinct()
        )
        large = stored(large, "components")
        low = large.groupBy(F.col("node").alias("at")).agg(F.min("hub").alias("low"))
        small = large.join(low, F.col("node") == F.col("at")).select(F.col("hub").alias("node"), F.col("low").alias("hub"))
        edges = stored(small.union(low).filter("node <> hub").distinct(), "components")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether every node has one hub and no hub has a hub itself."""
    ends = edges.select("node", "hub", F.lit(False).alias("is_hub")).union(
        edges.select("hub", F.lit(None).cast("bigint"), F.lit(True))
    )
    odd = ends.groupBy("node").agg(
        F.min("hub").alias("low"), F.max("hub").alias("high"), F.max("is_hub").alias("is_hub")
    )
    return odd.filter("low <> high or (is_hub and low is not null)").isEmpty()
