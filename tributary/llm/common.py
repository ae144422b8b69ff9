"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tributary.session import scratch_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Whether a query's shuffle files are deleted when it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def use_text_batches(spark: SparkSession, rows: int = 1000, size: str = "8m") -> None:
    """Hand whole texts to Python in batches of at most ``rows`` and about
    ``size`` bytes. Spark's usual 10,000 rows or 64 MB are meant for short rows;
    a task holds a batch several times over, as text, words and results."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def words(text: Column) -> Column:
    """The words of ``text`` in order; none when it is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of ``key`` as text leaves ``fold`` when divided by
    ``folds``. A null key is in no fold."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, at_most: int, *by: str) -> DataFrame:
    """At most ``at_most`` rows, spread evenly over the table by a hash of the
    columns ``by``, so that a re-run takes the same share. All rows when there
    are no more than that."""
    n = rows.count()
    if n > at_most:
        share = int(at_most / n * 2**32)
        rows = rows.where(F.pmod(F.xxhash64(*by, F.lit(1)), F.lit(2**32)) < share)
    return rows.limit(at_most)


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, at_most: int) -> DataFrame:
    """``key``, ``text`` and ``label`` of at most ``at_most`` labelled rows,
    spread over the table by a hash of their key. Nulls in any of them are left
    out; of several texts or labels for one key the smallest counts."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    sample = bounded_sample(known, at_most, "key")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    # The sample has at most ``at_most`` rows of two numbers, so it is sent to every executor.
    found = texts.join(F.broadcast(sample), "key")
    return found.groupBy("key").agg(F.min("text").alias("text"), F.min("label").alias("label"))


class Scratch:
    """Tables written to the cluster's shared checkpoint folder and read back.

    Writing a table cuts its lineage: lost executors cost only the tasks that
    were running. Each table can be dropped when it is no longer read; what
    remains is deleted when the session's JVM ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._root = scratch_root(spark, name)
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self._root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._made = 0
        self._fs.mkdirs(self._path(self._root))
        self._fs.deleteOnExit(self._path(self._root))

    def keep(self, df: DataFrame, tight: bool = False, by: str | None = None) -> DataFrame:
        """Write ``df`` and return what reads it. ``tight`` spares disk for some
        CPU time: it packs the table closer, and the shuffle files that writing
        it took are deleted at once, not when the driver collects its garbage.
        Rows are put into buckets by the column ``by``, so that grouping what is
        returned by that column shuffles none of them."""
        self._made += 1
        path = f"{self._root}/{self._made}"
        writer = df.write.option("compression", "zstd") if tight else df.write
        before = self._spark.conf.get(_FREE_SHUFFLES, "false")
        if tight:
            self._spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            kept = self._in_buckets(writer, path, by) if by else writer.parquet(path)
        finally:
            if tight:
                self._spark.conf.set(_FREE_SHUFFLES, before)
        kept = kept or self._spark.read.schema(df.schema).parquet(path)
        kept._scratch_path = path
        return kept

    def _in_buckets(self, writer: DataFrameWriter, path: str, by: str) -> DataFrame:
        """Only a table can have buckets. Its name is needed until it is first
        read; its files stay when the name is dropped."""
        name = f"scratch_{uuid.uuid4().hex}"
        buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        try:
            writer.format("parquet").option("path", path).bucketBy(buckets, by).saveAsTable(name)
            return self._spark.table(name)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def drop(self, *kept: DataFrame) -> None:
        """Delete tables that ``keep`` returned and nothing reads any more."""
        for df in kept:
            self._fs.delete(self._path(df._scratch_path), True)
