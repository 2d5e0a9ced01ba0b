"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkshelf.llm.tables import small_side, stored


def smallest_reachable(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For nodes 0 to ``nodes`` - 1 the smallest node they reach over the edges ``a[i]``-``b[i]``."""
    least = np.arange(nodes)
    while True:
        ends = least[a], least[b]
        apart = ends[0] != ends[1]
        if not apart.any():
            return least
        np.minimum.at(least, np.maximum(*ends)[apart], np.minimum(*ends)[apart])
        while (further := least[least]).tobytes() != least.tobytes():
            least = further


def _contracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edges of one partition, with every node hung on the smallest that it reaches there."""
    edges = pd.concat([pd.DataFrame({"u": [], "v": []}, dtype="int64"), *frames])
    nodes, ends = np.unique(edges[["u", "v"]].to_numpy(np.int64), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    least = smallest_reachable(a, b, len(nodes))
    hung = np.flatnonzero(least != np.arange(len(nodes)))
    yield pd.DataFrame({"u": nodes[hung], "v": nodes[least[hung]]})


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node each node can reach: columns ``node`` and ``component``.

    Every partition first contracts its own edges. Large-star and small-star
    steps then join what partitions found: each hangs the neighbours of a node
    on the smallest of them, until every edge leads to the smallest node of
    its component. Their number grows with the logarithm of the longest path,
    and a small graph needs none. Links never leave the executors. The least
    neighbours are stored before they are joined, so that a node with very many
    neighbours is no hot key: the join is a broadcast or is split at run time.
    After it a node keeps one edge for each distinct least neighbour, so the
    window over them is small. Nodes are integers. Only those with an edge to
    another node are returned; edges to null are left out.
    """
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
    edges = stored(edges.hint("rebalance").mapInPandas(_contracted, "u long, v long"), "component-edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = small_side(both.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "component-least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        hung = large.distinct().withColumn("least", F.min("v").over(Window.partitionBy("u")))
        ends = F.explode(F.array("u", "v")).alias("u")
        edges = stored(hung.select(ends, F.col("least").alias("v")).where("u > v").distinct(), "component-edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none of its own."""
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up")).distinct())
    return roles.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum("up").alias("ups")).where("ups > 1 or (ups = 1 and n > 1)").isEmpty()
