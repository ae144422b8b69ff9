"""Groups of linked rows: from links between ids to the smallest id reachable."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import Scratch


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups as the links ``a``-``b`` make, with one link per id: to
    the smallest id of its group. Keeps what a task returns in proportion to
    its ids, however densely they are linked."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        rx, ry = root[x], root[y]
        low = np.minimum(rx, ry)
        if np.array_equal(rx, ry):
            break
        np.minimum.at(root, rx, low)
        np.minimum.at(root, ry, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    linked = root != np.arange(len(ids))
    return ids[linked], ids[root[linked]]


def group_links(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every id in the links ``(a, b)``: the smallest
    id that it reaches.

    Each round joins every id's neighbours first to the smallest of them all,
    then to the smallest below the id itself, until every group is a star
    around its smallest id; the number of rounds grows with the logarithm of
    the longest chain. Minima are summed up before the shuffle and joined from
    written tables, so Spark can split an id with very many links.
    """

    def nearest(edges: DataFrame) -> DataFrame:
        return scratch.keep(edges.groupBy("u").agg(F.min("v").alias("m")))

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = nearest(both.union(edges.select("v", "v")).union(edges.select("u", "u")))
        wide = scratch.keep(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        below = nearest(wide)
        moved = wide.join(below, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        old, edges = edges, scratch.keep(moved.union(below.select("u", "m")).distinct())
        after = mark(edges)
        scratch.drop(old, low, wide, below)
        if after == before:
            break
        before = after
    tops = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
