"""How far the words of each source diverge from those of other sources.

Terms are counted per language and source. The kept terms of a language get
ids, and every group's counts over them form a segment tree. Trees are built
level by level with equal nodes shared, across all groups: where two groups
have the same counts, they have the same node. Two trees are then walked
together from their roots, equal pairs of nodes merged at each level, so that
each pair of counts is priced once however many terms have it.

Terms lie sorted by how common they are, so rare ones, whose counts are alike,
share most of their nodes. Blocks of terms are handled by separate tasks and
their sums added up; no task sees a whole vocabulary.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import Scratch

#: Probabilities are whole numbers of this part.
UNIT = 1_000_000_000
#: Terms in a block, and counts that the trees of a block may have in all.
BLOCK, CELLS = 1 << 14, 1 << 22
#: A task hands on its counts after this many terms or bytes of text.
HELD_TERMS, HELD_BYTES = 300_000, 1 << 25
# ASCII letters in lower case, bytes of other characters as they are, the rest as spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and of characters beyond ASCII, in UTF-8."""
    return text.translate(_LETTERS).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source."""
    held: dict = {}
    taken = terms = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            if n:
                same = lambda x: pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(n), np.int32)), pa.array([x])).dictionary_decode()
                yield pa.RecordBatch.from_arrays(
                    [same(lang), same(source), pa.array(n.keys(), pa.binary()), pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                    ["lang", "source", "term", "n", "docs"],
                )

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
            found = terms_of(text)
            n, docs = held.setdefault((lang, source), (Counter(), Counter()))
            terms -= len(n)
            n.update(found)
            docs.update(set(found))
            terms += len(n)
            taken += len(text)
            if taken > HELD_BYTES or terms > HELD_TERMS:
                yield from rows()
                held.clear()
                taken = terms = 0
    yield from rows()


def segment_trees(counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """One tree over each row of ``counts``, whose length is a power of two.

    Returns the levels, from the different counts at the leaves up to pairs of
    nodes one level below, and each row's root. Equal subtrees are one node."""
    leaves, at = np.unique(counts, return_inverse=True)
    levels, at = [leaves], at.reshape(counts.shape)
    while at.shape[1] > 1:
        below = levels[-1].shape[-1]
        nodes, up = np.unique(at[:, ::2] * below + at[:, 1::2], return_inverse=True)
        levels.append(np.stack(np.divmod(nodes, below)))
        at = up.reshape(len(counts), -1)
    return levels, at[:, 0]


def paired_counts(levels: list[np.ndarray], a: int, b: int) -> Iterator[tuple[int, int, int]]:
    """The different pairs of counts that two trees have at the same leaf, and
    at how many leaves. Both trees are walked at once; a pair of nodes that
    occurs in several places is entered once."""
    left, right, times = np.array([a]), np.array([b]), np.array([1])
    for depth in range(len(levels) - 1, 0, -1):
        below = levels[depth - 1].shape[-1]
        pairs, at = np.unique(levels[depth][:, left] * below + levels[depth][:, right], return_inverse=True)
        times = np.bincount(at.reshape(-1), np.tile(times, 2)).astype(np.int64)
        left, right = np.divmod(pairs, below)
    return zip(levels[0][left].tolist(), levels[0][right].tolist(), times.tolist())


def _share(count: int, total: int) -> int:
    return 1 + UNIT * (count + 1) // total


def _surprise(p: int, q: int) -> int:
    return (p - q) * (p - q) // q


def _price_blocks(groups: dict, top: int):
    """Sums the divergence of every two sources over blocks of terms, and picks
    each source's most surprising terms."""

    def price(lang: str, terms: list, held: list) -> Iterator[tuple]:
        sources, totals = groups[lang]
        row = {s: i for i, s in enumerate(sources)}
        # The last row holds the language as a whole; -1 pads the leaves and is no term.
        counts = np.full((len(sources) + 1, 1 << (len(terms) - 1).bit_length()), -1, np.int64)
        counts[:, : len(terms)] = 0
        for k, by_source in enumerate(held):
            for c in by_source:
                counts[row[c["source"]], k] = c["n"]
        counts[-1, : len(terms)] = counts[:-1, : len(terms)].sum(axis=0)
        levels, roots = segment_trees(counts)
        for i, one in enumerate(sources):
            for j in range(i):
                there = back = 0
                for x, y, times in paired_counts(levels, roots[i], roots[j]):
                    if x >= 0:
                        p, q = _share(x, totals[i]), _share(y, totals[j])
                        there += times * _surprise(p, q)
                        back += times * _surprise(q, p)
                yield lang, one, "pair", sources[j].encode(), there
                yield lang, sources[j], "pair", one.encode(), back
            worth = {}
            for x, y, _ in paired_counts(levels, roots[i], roots[-1]):
                p, q = _share(x, totals[i]), _share(y, totals[-1])
                if x > 0 and p > q:
                    worth[x, y] = _surprise(p, q)
            here = np.flatnonzero(counts[i] > 0)
            priced = ((worth.get(pair), k) for k, pair in zip(here.tolist(), zip(counts[i, here].tolist(), counts[-1, here].tolist())))
            for less, term in heapq.nsmallest(top, ((-value, terms[k]) for value, k in priced if value is not None)):
                yield lang, one, "term", term, -less

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, terms, held = None, [], []
        for batch in batches:
            for now, term, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "term", "counts"))):
                if terms and (now != lang or len(terms) >= min(BLOCK, max(1, CELLS // len(groups[lang][0])))):
                    yield _as_batch(price(lang, terms, held))
                    terms, held = [], []
                lang = now
                terms.append(term)
                held.append(counts)
        if terms:
            yield _as_batch(price(lang, terms, held))

    return run


def _as_batch(rows: Iterator[tuple]) -> pa.RecordBatch:
    lang, source, part, item, value = zip(*rows) if (rows := list(rows)) else ((),) * 5
    kinds = (pa.string(), pa.string(), pa.string(), pa.binary(), pa.decimal128(38, 0))
    arrays = [pa.array(x, k) for x, k in zip((lang, source, part, item, map(Decimal, value)), kinds)]
    return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 3, top: int = 200) -> DataFrame:
    """How the sources of each language differ: ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``.

    Rows of part ``pair`` name another source of the language and the sum, over
    all terms in at least ``min_docs`` of its documents, of the squared
    difference of their probabilities by the other's. Rows of part ``term`` name
    the ``top`` terms that a source uses more than its language does. Ranks
    count from the largest value; equal values are ordered by the item's bytes.

    Probabilities are smoothed by one occurrence of each term and are whole
    billionths, so every value is exact; one too large for a long is null. A null
    text, language or source is read as empty. Each row is a document of its own.

    The list of sources is sent to every task. It has as many entries as the
    square root of the pairs reported.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "divergence")
    whole = docs.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    counted = whole.select(F.col("text").cast("binary").alias("text"), "lang", "source").mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, docs long"
    )
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    terms = scratch.keep(by_term.where(F.col("docs") >= min_docs).select("lang", "term", "n", "counts").sortWithinPartitions("lang", "n", "term"))
    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = {r.lang: r["count"] for r in terms.groupBy("lang").count().collect()}
    groups: dict = {}
    for r in whole.select("lang", "source").distinct().join(used, ["lang", "source"], "left").orderBy("lang", "source").collect():
        sources, totals = groups.setdefault(r.lang, ([], []))
        sources.append(r.source)
        totals.append(r.n or 0)
    for name, (_, totals) in groups.items():
        totals[:] = [n + kept.get(name, 0) for n in (*totals, sum(totals))]
    priced = terms.select("lang", "term", "counts").mapInArrow(
        _price_blocks(groups, top), "lang string, source string, part string, item binary, value decimal(38,0)"
    )
    priced = scratch.keep(priced.withColumn("item", F.col("item").cast("string")))
    names = spark.createDataFrame([(k, s) for k, (sources, _) in groups.items() for s in sources], "lang string, source string")
    none = names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = priced.where("part = 'pair'").drop("part").unionByName(none.withColumn("value", F.lit(0).cast("decimal(38,0)")))
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        priced.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    return ranked.select("lang", "source", "part", "item", F.col("value").try_cast("long").alias("value"), "rank")
