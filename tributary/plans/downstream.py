"""Stored plays for those who read them: a feed of changes for copies of the
table elsewhere, and one table of facts for analysts.

The feed compares the table with ``announced``, the state that readers were last
told of. It is stored before that state moves on, so a run that stops halfway is
finished by running it again: its changes are then told twice, never lost, and
applying them twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.contract import PLAYS
from tributary.plans.ingest import Warehouse, read_silver_plays, silver_plays_schema
from tributary.plans.reports import with_user_version
from tributary.session import use_utc
from tributary.sinks.fs import Fs
from tributary.sinks.partitions import overwrite_partitions
from tributary.sinks.publish import publish_table

PLAY_KEY = ("snapshot_date", "play_id")


def change_feed(before: DataFrame, after: DataFrame, key: Iterable[str] = PLAY_KEY) -> DataFrame:
    """One row per ``key`` whose row is not the same in both tables: its
    ``change`` (insert, update or delete) and its values, for a delete the old
    ones. Keys are unique in each table and never null; null values equal null."""
    key = list(key)
    values = [c for c in after.columns if c not in key]
    side = lambda df, name: df.select(*key, F.struct(*values).alias(name))
    both = side(before, "old").join(side(after, "new"), key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select(*key, change.alias("change"), F.coalesce("new", "old").alias("row")).select(*key, "change", "row.*")


def apply_feed(table: DataFrame, feed: DataFrame, key: Iterable[str] = PLAY_KEY) -> DataFrame:
    """``table`` after the changes of ``feed``."""
    kept = table.join(feed.select(*key), list(key), "left_anti")
    return kept.select(*table.columns).unionByName(feed.where("change <> 'delete'").select(*table.columns))


def announce_changes(spark: SparkSession, warehouse: Warehouse, snapshots: Iterable[date | str]) -> DataFrame:
    """Store and return the feed of what changed in these snapshots of the
    plays table since they were last announced. Other snapshots aren't read."""
    use_utc(spark)
    fs, dates = Fs(spark), sorted({str(s) for s in snapshots})
    announced, feeds = warehouse.announced(PLAYS.name), warehouse.changes(PLAYS.name)
    chosen = F.col("snapshot_date").isin([F.lit(d).cast("date") for d in dates])
    now = read_silver_plays(spark, warehouse).where(chosen)
    told = spark.read.schema(silver_plays_schema()).parquet(announced).where(chosen) if fs.exists(announced) else now.limit(0)
    last = max((int(n.partition("=")[2]) for n in fs.list_names(feeds) if n.startswith("feed=")), default=0)
    feed, path = change_feed(told, now), f"{feeds}/feed={last + 1}"
    feed.write.parquet(path)
    overwrite_partitions(now, announced, dates)
    return spark.read.schema(feed.schema).parquet(path)


def listening_facts(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Every play once, as the latest snapshot has it, with its user's country
    and plan when it happened. ``silver`` is a stored table."""
    values = ["snapshot_date", "user_id", "content_id", "device_id", "played_at", "ms_played"]
    latest = silver.groupBy("play_id").agg(F.max(F.struct(*values)).alias("p")).select("play_id", "p.*")
    return with_user_version(latest, history, ["play_id"], counted=silver).select(
        "play_id", "user_id", "content_id", "device_id", "played_at", "ms_played",
        F.to_date("played_at").alias("event_date"), "snapshot_date", "country", "plan_tier", "version_valid_from",
    )


def publish_listening_facts(spark: SparkSession, warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Publish the facts by day of listening and read them back. The table is
    replaced whole, because a play sent again may have moved to another day."""
    use_utc(spark)
    facts, path = listening_facts(read_silver_plays(spark, warehouse), history), warehouse.facts("listening")
    publish_table(facts, path, partition_by="event_date")
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)
