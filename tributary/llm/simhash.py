"""SimHash near-duplicates by pigeonhole blocks.

A fingerprint holds, for each of 64 bits, whether more than half of the text's
word shingles set it in their hash. Fingerprints are cut into ``distance + 2``
blocks: two that differ in at most ``distance`` bits agree on at least two
whole blocks, so pairs are only looked for among fingerprints that share two
blocks, and their distance is then counted in full. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import ASCII_UPPER, Scratch
from tributary.llm.links import group_links, spanning_links

_LOWER = bytes.maketrans(ASCII_UPPER.encode(), ASCII_UPPER.lower().encode())
_SEED = 42
#: Fingerprints compared together; larger groups are dealt out in squares of this side.
SIDE = 512


def fingerprint(text: str, shingle: int) -> int:
    """The text's fingerprint as an unsigned number; zero without words."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(b" ".join(s), _SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """Fingerprints as 64-bit numbers (the top bit is the sign)."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    return of(F.coalesce(text, F.lit("")))


def block_masks(distance: int) -> list[int]:
    """For each pair of blocks, a mask of their bits, as signed numbers."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [m - 2**64 if m >= 2**63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _close_pairs(distance: int):
    """Compares the fingerprints of each group in a partition sorted by group."""
    keys = ["mask", "bits", "row", "column"]

    def compare(group: np.ndarray, fp: np.ndarray, node: np.ndarray) -> pd.DataFrame:
        found, at, step = [], np.arange(len(fp) - 1), 1
        while len(at := at[at + step < len(fp)]) and len(at := at[group[at] == group[at + step]]):
            close = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= distance]
            found.append((node[close], node[close + step]))
            step += 1
            if len(found) == 64:
                found = [spanning_links(*map(np.concatenate, zip(*found)))]
        a, b = spanning_links(*map(np.concatenate, zip(*found))) if found else (node[:0], node[:0])
        return pd.DataFrame({"a": a, "b": b})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            if left is not None:
                batch = pd.concat([left, batch], ignore_index=True)
            starts = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
            group, last = starts.cumsum(), int(np.flatnonzero(starts)[-1]) if len(batch) else 0
            left = batch.iloc[last:]
            whole = slice(0, last)
            yield compare(group[whole], batch.fp.to_numpy().view(np.uint64)[whole], batch.node.to_numpy()[whole])
        if left is not None:
            yield compare(np.zeros(len(left)), left.fp.to_numpy().view(np.uint64), left.node.to_numpy())

    return run


def near_links(prints: DataFrame, distance: int, scratch: Scratch) -> DataFrame:
    """Links ``(a, b)`` that join all nodes whose fingerprints differ in at
    most ``distance`` bits. Takes distinct ``fp`` with one ``node`` each.

    A group that shares two blocks and has more than ``SIDE`` fingerprints is
    dealt at random into parts, and every two parts meet in a task of their
    own, so no task holds a large group."""
    masks = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(block_masks(distance))))
    keyed = prints.select("fp", "node", F.inline(masks))
    shared = scratch.keep(keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1"))
    parts = F.ceil(F.col("n") / SIDE).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    squares = (
        keyed.join(shared, ["mask", "bits"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fp", "node", "mask", "bits", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    )
    return (
        squares.repartition("mask", "bits", "row", "column")
        .sortWithinPartitions("mask", "bits", "row", "column")
        .mapInPandas(_close_pairs(distance), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (a 64-bit number) and
    ``component``, the smallest key that it reaches over fingerprints that
    differ in at most ``distance`` bits. Null and empty texts have fingerprint
    zero and are linked like any other. Rows that share a key are one node; a
    row without a key belongs to its fingerprint's group and is never its
    smallest."""
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.keep(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("fp")))
    prints = scratch.keep(marked.groupBy("fp").agg(F.min("key").alias("node")))
    repeated = marked.where("key is not null").groupBy("key").agg(F.min("fp").alias("one"), F.max("fp").alias("two")).where("one <> two")
    again = marked.join(repeated.select("key"), "key").join(prints, "fp").select(F.col("key").alias("a"), F.col("node").alias("b"))
    links = near_links(prints.where("node is not null"), distance, scratch).union(again)
    groups = scratch.keep(group_links(links, scratch))
    named = scratch.keep(
        prints.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component"))
    )
    return marked.join(named, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component")
