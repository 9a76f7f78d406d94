"""Connected components, within a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intensiva.llm.storage import durable


def local_roots(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the edges connect it with."""
    root = np.arange(n)
    while True:
        a, b = root[one], root[other]
        low, high = np.minimum(a, b), np.maximum(a, b)
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); component is its smallest reachable node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest one, then its smaller neighbours. Nodes are
    never gathered per component, so one of any size is fine.
    """
    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    links = durable(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = smallest(large)
        links = durable(large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .union(least).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
