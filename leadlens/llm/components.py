"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import written


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes reaches over the links (a, b)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink neighbours to the smallest node next to them.

    ``edges`` are (a, b) with a > b. With ``larger``, every node links its larger neighbours to
    the smallest node around it; otherwise it links its smaller neighbours and itself.
    """
    if larger:
        around = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("u", "v")
        least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        out = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).join(written(least, "least"), "u")
        return out.select(F.col("v").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
    least = written(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two bigint columns; direction, repeats and self-links do not matter, and a link
    with a null end is no link. The alternation of large-star and small-star steps ends when the
    table no longer changes, after about log(n) rounds. Each step aggregates before it joins, and
    no group is ever gathered in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("differ"))
    edges = written(edges.where("differ").select("a", "b").distinct(), "links")
    state = None
    while True:
        edges = written(_star(_star(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
