"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors closer than ``epsilon`` have the wanted cosine. They are put on a
grid of that width along the leading principal dimensions and sorted by grid
cell; the sorted sequence is cut into blocks. Two blocks whose bounding boxes
lie farther apart than epsilon hold no pair and never meet; two that may are
joined recursively, halving their intervals and skipping distant halves, until
small intervals are compared in full with double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.common import Scratch, bounded_sample
from tributary.llm.links import group_links, spanning_links

#: Vectors in a block, and in an interval that is compared in full.
BLOCK, LEAF = 1024, 256
#: Log2 of the neighbouring blocks that make up one side of a square.
SIDE = 3


def principal_axes(vectors: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` directions in which the vectors differ most, one a column."""
    centred = vectors - vectors.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :n]


def _unit(vectors: np.ndarray) -> np.ndarray:
    v = np.asarray(vectors, np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def join_intervals(a: np.ndarray, b: np.ndarray, pa: np.ndarray, pb: np.ndarray, cosine: float) -> Iterator[tuple]:
    """Pairs (rows of a, rows of b) of unit vectors with at least that cosine.
    ``pa`` and ``pb`` are their positions on the leading dimensions."""
    reach = 2 - 2 * cosine + 1e-9
    open_ = [(0, len(a), 0, len(b))]
    while open_:
        i, j, k, m = open_.pop()
        gap = np.maximum(0, np.maximum(pb[k:m].min(0) - pa[i:j].max(0), pa[i:j].min(0) - pb[k:m].max(0)))
        if gap @ gap > reach:
            continue
        if max(j - i, m - k) <= LEAF:
            x, y = np.nonzero(a[i:j] @ b[k:m].T >= cosine)
            if len(x):
                yield x + i, y + k
        elif j - i >= m - k:
            half = (i + j) // 2
            open_ += [(i, half, k, m), (half, j, k, m)]
        else:
            half = (k + m) // 2
            open_ += [(i, j, k, half), (i, j, half, m)]


def _blocks(axes: np.ndarray, kind: type):
    """Cuts a partition, sorted along the grid, into blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                raw = np.stack(part.vector.to_numpy()).astype(kind)
                place = _unit(raw) @ axes
                yield pd.DataFrame({
                    "block": [(task << 32) + made], "low": [place.min(0)], "high": [place.max(0)],
                    "nodes": [part.node.to_numpy()], "copies": [part.copies.to_numpy()], "data": [raw.tobytes()],
                })
                made += 1

    return run


def _join_square(axes: np.ndarray, kind: type, cosine: float):
    """For the blocks of one square, each with those it is to be compared with
    (``others``): how many vectors each vector is linked with, and links that
    keep their groups together."""

    def run(square: pd.DataFrame) -> pd.DataFrame:
        held, found = {r.block: r for r in square.itertuples()}, []
        unit = {k: _unit(np.frombuffer(r.data, kind).reshape(len(r.nodes), -1)) for k, r in held.items()}
        place = {k: u @ axes for k, u in unit.items()}
        for block, other in ((k, o) for k, r in held.items() for o in r.others):
            ids, other_ids = np.asarray(held[block].nodes), np.asarray(held[other].nodes)
            copies, other_copies = np.asarray(held[block].copies), np.asarray(held[other].copies)
            links, other_links, ends = np.zeros(len(ids), int), np.zeros(len(other_ids), int), []
            for x, y in join_intervals(unit[block], unit[other], place[block], place[other], cosine):
                if block == other:
                    x, y = x[x != y], y[x != y]
                else:
                    other_links += np.bincount(y, copies[x], len(other_ids)).astype(int)
                links += np.bincount(x, other_copies[y], len(ids)).astype(int)
                ends.append(spanning_links(ids[x], other_ids[y]))
            a_end, b_end = map(np.concatenate, zip(*ends)) if ends else (ids[:0], ids[:0])
            a_end, b_end = spanning_links(a_end, b_end)
            one, two = links > 0, other_links > 0
            found.append(pd.DataFrame({
                "a": np.concatenate([a_end, ids[one], other_ids[two]]),
                "b": np.concatenate([b_end, ids[one], other_ids[two]]),
                "links": np.concatenate([np.zeros(len(a_end), int), links[one], other_links[two]]),
            }))
        return pd.concat(found)

    return run


def _find_links(classes: DataFrame, kind: type, cosine: float, dimensions: int, scratch: Scratch) -> DataFrame:
    """What ``_join_square`` finds among different vectors of one length."""
    sample = np.array([r.vector for r in bounded_sample(classes.select("vector", "h"), 20000, "h").collect()], float)
    axes = principal_axes(_unit(sample), dimensions)
    width = float(np.sqrt(2 - 2 * cosine))

    @F.pandas_udf("array<int>")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.floor(_unit(np.stack(vectors.to_numpy())) @ axes / width).astype(np.int32)))

    ordered = classes.select("node", "copies", "vector", cell("vector").alias("cell"))
    blocks = scratch.keep(
        ordered.repartitionByRange("cell", "node")
        .sortWithinPartitions("cell", "node")
        .select("node", "copies", "vector")
        .mapInPandas(
            _blocks(axes, kind),
            "block long, low array<double>, high array<double>, nodes array<long>, copies array<long>, data binary",
        )
    )
    # Blocks can only hold a pair if they touch the same or neighbouring cells of the first dimension.
    first = lambda c: F.floor(F.col(c)[0] / width)
    here = blocks.select("block", "low", "high", F.explode(F.sequence(first("low"), first("high"))).alias("cell"))
    there = blocks.select(
        F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
        F.explode(F.sequence(first("low") - 1, first("high") + 1)).alias("cell"),
    )
    gap = sum(
        F.pow(F.greatest(F.lit(0.0), F.col("other_low")[i] - F.col("high")[i], F.col("low")[i] - F.col("other_high")[i]), 2)
        for i in range(min(dimensions, axes.shape[1]))
    )
    pairs = here.join(there, "cell").where((F.col("block") <= F.col("other")) & (gap <= width**2 + 1e-9))
    # Pairs of blocks are dealt into squares, so that a block travels once for a square, not once for a pair.
    square = [F.shiftright("block", SIDE).alias("row"), F.shiftright("other", SIDE).alias("column")]
    both = F.array(F.struct("block", "other"), F.struct(F.col("other").alias("block"), F.lit(None).cast("long").alias("other")))
    others = pairs.select(*square, F.inline(both)).groupBy("row", "column", "block").agg(F.collect_set("other").alias("others"))
    found = scratch.keep(
        others.join(blocks.select("block", "nodes", "copies", "data"), "block")
        .groupBy("row", "column")
        .applyInPandas(_join_square(axes, kind, cosine), "a long, b long, links long")
    )
    scratch.drop(blocks)
    return found


def link_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95, dimensions: int = 8
) -> DataFrame:
    """One row per row of ``rows``: its key, ``links`` (how many other rows have
    at least that cosine with it) and ``component`` (the smallest key that it
    reaches over such links, its own included).

    Vectors link with others of their length. Those that are null, zero or
    empty or that hold null or non-finite numbers link with nothing; nor do
    rows without a key. Equal vectors are compared once and counted as often as
    they occur. Rows that share a key are one node.
    """
    scratch = Scratch(rows.sparkSession, "vectors")
    inner = rows.schema[vector].dataType.elementType
    kind = np.float32 if isinstance(inner, T.FloatType) else np.float64
    v = F.col("vector")
    sound = F.exists(v, lambda x: x != 0) & ~F.exists(
        v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    # Two hashes name a vector's content, so that rows need not be joined by whole vectors.
    named = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).withColumns(
        {"h": F.xxhash64("vector"), "g": F.hash("vector"), "sound": F.coalesce(sound, F.lit(False)) & F.col("key").isNotNull()}
    )
    alone = named.select(F.col("key").alias(key), F.lit(0).cast("long").alias("links"), F.col("key").alias("component"))
    fits = F.col("sound")
    classes = scratch.keep(
        named.where(fits).groupBy("h", "g").agg(F.min("key").alias("node"), F.count("*").alias("copies"), F.min("vector").alias("vector"))
    )
    # Vectors of different lengths have no cosine, so each length has a grid of its own.
    lengths = sorted(r.n for r in classes.select(F.size("vector").alias("n")).distinct().collect())
    if not lengths:
        return alone
    found = reduce(DataFrame.union, (_find_links(classes.where(F.size("vector") == n), kind, cosine, dimensions, scratch) for n in lengths))
    repeated = named.where(fits).groupBy("key").agg(F.min(F.struct("h", "g")).alias("one"), F.max(F.struct("h", "g")).alias("two")).where("one <> two")
    again = named.where(fits).join(repeated.select("key"), "key").join(classes, ["h", "g"]).select(F.col("key").alias("a"), F.col("node").alias("b"))
    groups = group_links(found.select("a", "b").union(again), scratch)
    sums = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    whole = scratch.keep(
        classes.select("h", "g", "node", "copies")
        .join(groups, "node", "left")
        .join(sums, "node", "left")
        .select("h", "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    linked = named.where(fits).select("key", "h", "g").join(whole, ["h", "g"]).select(F.col("key").alias(key), "links", "component")
    rest = named.where(~fits).select(F.col("key").alias(key), F.lit(0).cast("long").alias("links"), F.col("key").alias("component"))
    return linked.union(rest)
