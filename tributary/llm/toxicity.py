"""Toxicity scoring: boosted trees over dense features, calibrated.

Insults are learned from labelled texts as the words that toxic texts use and
clean texts do not. Each text is then described by a few densities and rates,
gradient-boosted trees turn these into a raw score, and an isotonic curve,
fitted on texts that the trees have not seen, turns that into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import Scratch, labelled_texts

#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros".split()
)

#: Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = (
    "lexicon_density", "lexicon_hits", "lexicon_near_second_person", "second_person_density",
    "disguised_hits", "disguised_density", "capital_rate", "shouted_rate", "exclamation_rate", "punctuation_rate",
)

_LETTERS = re.compile(r"[^\W\d_]+")
_MIXED = re.compile(r"[\w@$!*.\-]{3,40}")
_TO_LAST_MARK = re.compile(r".*[0-9@$!*.\-_]")
_TO_LAST_LETTER = re.compile(r".*[^\W\d_]")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_MARKS = re.compile(r"[!-/:-@\[-`{-~]")
_SHOUTED = re.compile(r"\b[A-ZÀ-ÖØ-Þ]{3,}\b")
_NEAR = 5


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    base_rate: float


def mixed_words(text: str) -> Iterator[str]:
    """Words that a letter and a digit or mark are still to come for, in pieces
    of at most 40 characters. Takes time in proportion to the text, also where it
    has no spaces."""
    for run in text.split():
        if run.isalpha() or not (mark := _TO_LAST_MARK.match(run)) or not (letter := _TO_LAST_LETTER.match(run)):
            continue
        until = min(mark.end(), letter.end())
        for word in _MIXED.finditer(run):
            if word.start() >= until:
                break
            yield word[0]


def text_features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one text; all zero when it is empty."""
    plain = _LETTERS.findall(text.lower())
    hits = [i for i, w in enumerate(plain) if w in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(plain[max(0, i - _NEAR) : i + _NEAR + 1]) for i in hits)
    disguised = 0
    for w in mixed_words(text):
        bare = w.strip("!.*-_").lower()
        if not bare.isalpha():
            undone = re.sub(r"[^\w]|[\d_]", "", bare.translate(DISGUISES))
            disguised += undone in lexicon
    n, chars = max(1, len(plain)), max(1, len(text))
    return [
        len(hits) / n, float(min(len(hits), 20)), near / n, sum(w in SECOND_PERSON for w in plain) / n,
        float(min(disguised, 20)), disguised / n, len(_CAPITALS.findall(text)) / chars,
        len(_SHOUTED.findall(text)) / n, text.count("!") / n, len(_MARKS.findall(text)) / chars,
    ]


def feature_array(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.array(text_features(t, lexicon)) for t in batch], dtype=object)

    return features(F.coalesce(text, F.lit("")))


def learn_lexicon(labelled: DataFrame, at_most: int = 5000, odds: float = 12.0) -> frozenset[str]:
    """Words whose odds of standing in a toxic text, against a clean one, are
    ``odds`` times the usual; the ``at_most`` strongest. Takes ``text`` and
    ``label``, and counts each word once per text."""
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return frozenset()
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    ratio = ((F.col("bad") + 0.1) / (toxic + 0.2)) / ((F.col("good") + 0.1) / (clean + 0.2))
    strongest = (
        labelled.select("label", F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
        .where((F.col("bad") >= 3) & (ratio >= odds))
        .orderBy((ratio * F.sqrt("bad")).desc(), "word")
        .limit(at_most)
    )
    return frozenset(r.word for r in strongest.collect())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    at_most: int = 20000,
) -> ToxicityModel:
    """Learn from at most ``at_most`` labelled rows (1 toxic, 0 clean), spread
    over the table by a hash of their key. Null keys, labels and texts teach
    nothing. With a single label the score is a constant near it."""
    scratch = Scratch(docs.sparkSession, "toxicity")
    rows = scratch.keep(labelled_texts(docs, labels, key, text, label, at_most))
    part = F.pmod(F.xxhash64("key", F.lit(2)), F.lit(4))
    lexicon = learn_lexicon(rows.where(part < 2))
    seen = scratch.keep(
        rows.select("key", part.alias("part"), F.col("label").cast("double"), feature_array(F.col("text"), lexicon).alias("f"))
        .withColumn("features", array_to_vector("f"))
        .drop("f")
        .repartition(1)  # short rows by now
        .sortWithinPartitions("key")
    )
    counts = {r.part: (r.n, r.bad) for r in seen.groupBy("part").agg(F.count("*").alias("n"), F.sum("label").alias("bad")).collect()}
    n, bad = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not 0 < bad < n:
        return ToxicityModel(lexicon, None, None, bad / n if n else 0.0)
    # Words of the lexicon's own texts look more telling than they are, so the trees learn from others.
    unseen = seen.where("part = 2")
    usable = 0 < counts.get(2, (0, 0))[1] < counts.get(2, (0, 0))[0]
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=5, maxBins=64).fit(unseen if usable else seen)
    raw = trees.transform(seen.where("part = 3") if usable and 3 in counts else seen)
    curve = IsotonicRegression(featuresCol="raw").fit(raw.select("label", vector_to_array("probability")[1].alias("raw")))
    scratch.drop(rows, seen)
    return ToxicityModel(lexicon, trees, curve, bad / n)


def score_toxicity(model: ToxicityModel, docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs``, whole in the column ``doc``, with ``toxicity``,
    the probability (0 to 1) that its text is toxic. Null counts as empty."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    if model.trees is None:
        return rows.select("doc", F.lit(float(model.base_rate)).alias("toxicity"))
    features = rows.select("doc", array_to_vector(feature_array(F.col("text"), model.lexicon)).alias("features"))
    raw = model.trees.transform(features).select("doc", vector_to_array("probability")[1].alias("raw"))
    return model.curve.transform(raw).select("doc", F.col("prediction").alias("toxicity"))
