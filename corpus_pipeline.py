"""A corpus made ready for training, in five stages.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it kept, and the folder of source tables, and returns
documents; the last returns them as tokens. ``run`` applies them all, writing
each stage's result to the cluster's shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import common, mixing, pieces, queries, secrets, simhash, toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Documents with this probability of being toxic, or more, are left out.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the labels' model finds toxic. Null and empty
    texts are scored as empty ones, which stay unless most labelled ones are toxic."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    common.use_text_batches(spark)
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(model, docs.select(*COLUMNS))
    return scored.where(F.col("toxicity") < TOXIC).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the
    smallest id. Documents without an id are kept, for nothing tells which of
    them to keep; of equal rows one stays."""
    common.use_text_batches(spark)
    found = simhash.near_duplicates(docs, shingle=4, distance=4)
    first = found.where("doc_id = component").select("doc_id").distinct()
    numbered = docs.select(*COLUMNS).where("doc_id is not null").join(first, "doc_id", "left_semi")
    return numbered.dropDuplicates(["doc_id"]).select(*COLUMNS).union(docs.select(*COLUMNS).where("doc_id is null"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; the documents stay. A null text has none."""
    common.use_text_batches(spark)
    done = docs.select(*COLUMNS, secrets.redact(F.col("text")).alias("r"))
    length = F.when(F.col("r.found") > 0, F.length("r.text").cast("long")).otherwise(F.col("n_chars"))
    return done.withColumns({"text": F.col("r.text"), "n_chars": length}).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that each source has its share. Those
    without a source are one more source; those without words are taken as they come."""
    size = F.coalesce(F.regexp_count("text", F.lit(common.WORD)), F.lit(0))
    mixed, _, _ = mixing.mix_sources(docs.select(*COLUMNS), F.array("source"), size, ["doc_id", "text"], queries.source_weights(docs))
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to its text. A
    null text has no ids, an empty one an empty list."""
    common.use_text_batches(spark)
    both = pieces.encode_and_decode(pieces.load_pieces(), F.col("text"))
    same = F.col("r.decoded").eqNullSafe(F.translate("text", pieces.MARK, " "))
    done = docs.select("doc_id", "source", "text", both.alias("r"))
    return done.select("doc_id", "source", "r.pieces", F.size("r.pieces").alias("n_pieces"), same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` of the folder."""
    scratch = common.Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    before = None
    for _, stage in STAGES:
        done = scratch.keep(stage(spark, docs, sf_dir))
        if before is not None:
            scratch.drop(before)
        before = docs = done
    return docs
