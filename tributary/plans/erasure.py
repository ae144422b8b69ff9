"""Erasing one user from a warehouse, as a privacy request demands.

Every layer is counted first, reading only the columns that tell whose a row
is; then just the partitions that hold the user are written again without
them. Layers are independent and each partition is replaced whole, so a run that
stops halfway is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.contract import CORRUPT_COLUMN, PLAYS, USERS, FeedContract
from tributary.operators.quality import typed_column
from tributary.plans.ingest import Warehouse
from tributary.session import use_utc
from tributary.sinks.fs import Fs
from tributary.sinks.partitions import overwrite_partitions, partition_dir
from tributary.sinks.publish import leftover_copies, publish_table, rewrite_copy

USER = "user_id"
_REPORT = "layer string, snapshot_date date, removed_rows long, kept_rows long"


def _raw_row_of(contract: FeedContract, user: int) -> Column:
    """Whether an untyped row is the user's: by its id, or, where that doesn't
    cast or the whole line was unreadable, by their number standing in the text."""
    number = rf"(?<![0-9]){user}(?![0-9])"
    cast = typed_column(contract, USER)
    named = F.when(cast.isNull(), F.col(USER).rlike(number)).otherwise(cast == user)
    return F.coalesce(named, F.lit(False)) | F.coalesce(F.col(CORRUPT_COLUMN).rlike(number), F.lit(False))


def _erase_partitions(spark: SparkSession, path: str, theirs: Column, raw: bool, by: str = "snapshot_date") -> list[tuple]:
    """Remove the user from a table partitioned by ``by``. Returns each
    partition's value with the rows removed and kept."""
    fields = [T.StructField(USER, T.StringType()), T.StructField(CORRUPT_COLUMN, T.StringType())] if raw else [T.StructField(USER, T.LongType())]
    rows = spark.read.schema(T.StructType([*fields, T.StructField(by, T.StringType())])).parquet(path)
    counted = rows.groupBy(by).agg(F.count_if(theirs).alias("removed"), F.count_if(~theirs).alias("kept")).collect()
    # Partitions of different runs may differ in their columns; each keeps its own.
    alike: dict[str, list[str]] = {}
    for value in (r[by] for r in counted if r.removed):
        alike.setdefault(spark.read.parquet(partition_dir(path, by, value)).schema.json(), []).append(value)
    for values in alike.values():
        whole = spark.read.option("basePath", path).parquet(*[partition_dir(path, by, v) for v in values])
        overwrite_partitions(whole.where(~theirs), path, values, by)
    return [(r[by], r.removed, r.kept) for r in counted]


def _erase_streamed(spark: SparkSession, path: str, theirs: Column) -> list[tuple]:
    """The same for lines landed by a stream, which lie in one partition a batch
    within each snapshot's."""
    out = []
    for name in Fs(spark).list_names(path):
        if name.startswith("snapshot_date="):
            parts = _erase_partitions(spark, f"{path}/{name}", theirs, True, "stream_batch")
            out.append((name.partition("=")[2], sum(p[1] for p in parts), sum(p[2] for p in parts)))
    return out


def _erase_feeds(spark: SparkSession, path: str, theirs: Column) -> list[tuple]:
    """The same for all feeds of changes together, which hold several snapshots each."""
    parts = _erase_partitions(spark, path, theirs, False, "feed")
    return [(None, sum(p[1] for p in parts), sum(p[2] for p in parts))]


def _erase_history(spark: SparkSession, path: str, theirs: Column) -> list[tuple]:
    """Republish the history without the user, and rewrite copies of it that
    interrupted runs left behind."""
    table = spark.read.parquet(path)
    removed, kept = table.agg(F.count_if(theirs), F.count_if(~theirs)).first()
    if removed:
        publish_table(table.where(~theirs), path)
    for copy in leftover_copies(spark, path):
        rewrite_copy(spark, copy, table.schema, ~theirs)
    return [(None, removed, kept)]


def erase_user(spark: SparkSession, warehouse: Warehouse, user: int) -> DataFrame:
    """Remove the user's rows from every layer of both feeds.

    Returns one row per layer and snapshot that it held: ``removed_rows`` and
    ``kept_rows``. The history has one row without a snapshot. Running it again
    removes nothing. No feed may be ingested into the warehouse meanwhile."""
    use_utc(spark)
    fs, done = Fs(spark), []
    typed = F.coalesce(F.col(USER) == user, F.lit(False))
    for contract in (PLAYS, USERS):
        feed, raw = contract.name, _raw_row_of(contract, user)
        layers = {
            f"bronze_{feed}": (warehouse.bronze(feed), lambda p, raw=raw: _erase_partitions(spark, p, raw, True)),
            f"bronze_stream_{feed}": (warehouse.bronze_stream(feed), lambda p, raw=raw: _erase_streamed(spark, p, raw)),
            f"quarantine_{feed}": (warehouse.quarantine(feed), lambda p, raw=raw: _erase_partitions(spark, p, raw, True)),
            f"silver_{feed}": (
                warehouse.silver(feed),
                lambda p, dated=contract is PLAYS: _erase_partitions(spark, p, typed, False) if dated else _erase_history(spark, p, typed),
            ),
        }
        # What readers of changes were told, and each feed of changes.
        layers[f"announced_{feed}"] = (warehouse.announced(feed), lambda p: _erase_partitions(spark, p, typed, False))
        layers[f"changes_{feed}"] = (warehouse.changes(feed), lambda p: _erase_feeds(spark, p, typed))
        for layer, (path, erase) in layers.items():
            if fs.exists(path):
                done += [(layer, snapshot, removed, kept) for snapshot, removed, kept in erase(path)]
    return spark.createDataFrame(done, _REPORT.replace("snapshot_date date", "snapshot_date string")).withColumn(
        "snapshot_date", F.col("snapshot_date").cast("date")
    )
