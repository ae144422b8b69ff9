"""Language identification by nearest centroid.

A text becomes a vector of hashed character 1- to 3-grams, weighted by TF-IDF
and scaled to length one. Each language is represented by several centroids,
found by clustering its training vectors, so that a language written in
different styles is not forced into one average. A text gets the language of
the centroid with the largest cosine; it is rejected when it lies farther from
that centroid than nearly all training texts of the language did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_PRIMES = np.array([[0x9E3779B1, 0, 0], [0x85EBCA77, 0xC2B2AE3D, 0], [0x27D4EB2F, 0x165667B1, 0xD3A2646D]], np.uint32)


@dataclass(frozen=True)
class CentroidModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # one unit vector per row
    idf: np.ndarray
    reach: np.ndarray  # smallest cosine accepted by each centroid


def gram_counts(text: str, slots: int) -> np.ndarray:
    """How often each slot is hit by the text's character n-grams. Digits and
    ASCII punctuation count as spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 97, np.uint32(32), codes)
    hits = []
    for n in (1, 2, 3):
        if len(codes) >= n:
            mixed = sum(codes[i : len(codes) - n + 1 + i] * _PRIMES[n - 1, i] for i in range(n))
            hits.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(slots))
    return np.bincount(np.concatenate(hits), minlength=slots) if hits else np.zeros(slots, int)


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts).astype(np.float32) * idf
    length = np.linalg.norm(v)
    return v / length if length else v


def cluster(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Spherical k-means; fewer centroids when clusters run empty."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:k]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_centroids(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    per_language: int = 600,
    centroids: int = 4,
    slots: int = 8192,
    rejected_share: float = 0.002,
) -> CentroidModel:
    """Learn from at most ``per_language`` different texts of each language,
    spread over the table by hash. Rows without text or language teach nothing.
    ``rejected_share`` is the share of a centroid's training texts that may lie
    beyond the distance it accepts.

    Texts are turned into their n-gram counts where they lie; only these, of a
    size that doesn't depend on the text, come to the driver."""
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("h")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    # A row for each language: the part of its different texts that holds about twice as many as wanted.
    part = usable.groupBy("lang").agg((2 * per_language / F.approx_count_distinct("h")).alias("part"))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        def pack(t: str) -> bytes:
            c = gram_counts(t, slots)
            at = np.flatnonzero(c)
            return np.concatenate([at, c[at]]).astype(np.uint32).tobytes()

        return texts.map(pack)

    some = usable.join(F.broadcast(part), "lang").where(F.pmod("h", F.lit(2**32)) < F.col("part") * 2**32)
    different = some.groupBy("lang", "h").agg(F.min("text").alias("text"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    sample = different.withColumn("at", order).where(F.col("at") <= per_language)
    counts: dict[str, list[np.ndarray]] = {}
    for r in sample.orderBy("lang", "text").select("lang", counted("text").alias("c")).collect():
        at, n = np.frombuffer(r.c, np.uint32).reshape(2, -1)
        counts.setdefault(r.lang, []).append(np.bincount(at, n, slots))
    if not counts:
        return CentroidModel([], np.zeros((0, slots), np.float32), np.ones(slots, np.float32), np.zeros(0))
    seen = sum((c > 0).astype(np.int64) for cs in counts.values() for c in cs)
    total = sum(map(len, counts.values()))
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + 1
    names, centres, reach = [], [], []
    for name, cs in counts.items():
        vectors = np.stack([unit_vector(c, idf) for c in cs])
        found = cluster(vectors, centroids)
        best = vectors @ found.T
        for i in range(len(found)):
            own = best[best.argmax(axis=1) == i, i]
            names.append(name)
            centres.append(found[i])
            reach.append(np.quantile(own, rejected_share) if len(own) else 0.0)
    return CentroidModel(names, np.stack(centres).astype(np.float32), idf, np.array(reach))


def nearest_language(model: CentroidModel, text: Column) -> Column:
    """A struct for each text: ``lang`` (the nearest centroid's), ``score``
    (its cosine, 0 to 1) and ``accepted`` (false beyond the centroid's reach).
    A text that is null or has no letter, and any text when nothing was
    learned, gets ``und``, 0 and false."""
    slots = len(model.idf)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for t in batch:
                cosines = model.centroids @ unit_vector(gram_counts(t, slots), model.idf)
                i = int(cosines.argmax())
                score = min(1.0, max(0.0, float(cosines[i])))
                out.append((model.languages[i], score, score >= model.reach[i]))
            yield pd.DataFrame(out, columns=["lang", "score", "accepted"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return none
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, nearest(F.coalesce(text, F.lit("")))).otherwise(none)
