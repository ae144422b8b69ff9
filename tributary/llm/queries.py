"""The operators applied to a folder of tables, with production parameters.

Each function takes the session and a folder holding ``documents``, ``labels``
and ``embeddings`` as Parquet, and returns one row per document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    audit,
    common,
    compression_quality,
    language_id,
    line_dedup,
    mixing,
    pieces,
    pitman_yor,
    quality_rules,
    secrets,
    simhash,
    toxicity,
    vectors,
    whitening,
)

#: A score from here on counts as its label.
PREDICTED = 0.3
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    common.use_text_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = common.in_fold(F.col("doc_id"), 3, 1)
    model = language_id.fit_centroids(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.nearest_language(model, F.col("text")).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.accepted")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules. Very
    short and very repetitive texts fail whatever the rules say."""
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        quality_rules.apply_rules(_table(spark, folder, "documents"), lang="lang")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "mean_word_chars", "symbols_per_word", "stop_word_ratio", "dup_line_ratio", "bar_word_ratio", "failed",
        )
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is to a model of six sevenths of them."""
    held_out = common.in_fold(F.col("doc_id"), 7, 2)
    scored = pitman_yor.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("add_one").alias("base_score"), "score", "perplexity",
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.95; one of each group is kept."""
    linked = vectors.link_vectors(_table(spark, folder, "embeddings"))
    return linked.select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"),
    )


def source_weights(docs: DataFrame) -> dict:
    """Weights by source, in the order of their names' characters, null last."""
    names = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(names)}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = _table(spark, folder, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(common.WORD)), F.lit(0))
    mixed, held, targets = mixing.mix_sources(docs, F.array("source"), size, ["doc_id", "text"], source_weights(docs))
    by_source = spark.createDataFrame([(s, held[s], float(targets[s])) for s in held] or [(None, 0, 0.0)], "source string, source_size long, target double")
    source = F.col("doc.source")
    joined = mixed.join(F.broadcast(by_source), source.eqNullSafe(by_source.source), "left")
    return joined.select(
        "doc.doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), (F.col("size") * F.col("copies")).alias("taken"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good text, learned from the labels."""
    docs = _table(spark, folder, "documents")
    held_out = common.in_fold(F.col("doc_id"), 5, 0)
    model = compression_quality.fit_compression(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), compression_quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels."""
    docs = _table(spark, folder, "documents")
    held_out = common.in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(model, docs.select("doc_id", "text"))
    return scored.select("doc.doc_id", "toxicity").select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= PREDICTED).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, by kind."""
    found = _table(spark, folder, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("spans"))
    base = ("assign", "access", "hex")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text they decode to."""
    text = pieces.encode_and_decode(pieces.load_pieces(), F.col("text"))
    done = _table(spark, folder, "documents").select("doc_id", text.alias("r"))
    return done.select("doc_id", F.size("r.pieces").cast("long").alias("n_pieces"), "r.pieces", "r.decoded")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings, in steps of 1/1024, on their eight leading components."""
    step = lambda c: F.when(F.abs(c) < float("inf"), F.floor(c.cast("double") * 1024) + 100000)
    rows = _table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", step).alias("steps"))
    done = whitening.whiten(rows, vector="steps", components=8)
    off = F.zip_with("vector", "sums", lambda x, s: (F.col("n") * x - s).cast("decimal(19,0)"))
    whole = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return done.select(
        "vec_id", "n", "explained", "identity_error", whole.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "at").alias("explained"), "identity_error"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after lines that five documents or more share were left in
    one of them only."""
    done = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), min_docs=5, min_chars=40)
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the others in its language,
    and the terms that set it apart."""
    return audit.source_divergence(_table(spark, folder, "documents"), min_docs=3, top=200)
