"""Corrections to a warehouse after ingestion: rejected plays whose values can
be recovered, and users that the source has deleted."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.contract import PLAYS, USERS, FeedContract
from tributary.functions.recovery import usual_form
from tributary.functions.temporal import event_date
from tributary.operators import history
from tributary.operators.dedup import dedup_latest
from tributary.operators.quality import REASON, cast_to_contract, split_valid, tag_rejects, typed_column
from tributary.plans.ingest import Warehouse, silver_plays_schema
from tributary.session import use_utc
from tributary.sinks.partitions import landed_partitions, overwrite_partitions
from tributary.sinks.publish import publish_table
from tributary.sources.layers import read_bronze, read_layer, scan_dimension


def recover_rejects(rejects: DataFrame, contract: FeedContract = PLAYS) -> tuple[DataFrame, DataFrame]:
    """Quarantined rows to (rows that are clean once their values are written
    in the usual form, typed; rows that still fail, raw, with their reason)."""
    others = [c for c in rejects.columns if c not in (*contract.names, REASON)]
    forms = F.struct(*[usual_form(F.col(f.name), f.dtype).alias(f.name) for f in contract.fields])
    # Behind a generator the forms are worked out once, not in every rule that uses them.
    usual = rejects.select(*others, F.struct(*contract.names).alias("_raw"), F.inline(F.array(forms)))
    tagged = tag_rejects(usual, contract)
    recovered = cast_to_contract(tagged.where(F.col(REASON).isNull()), contract, ("snapshot_date",))
    failing = tagged.where(F.col(REASON).isNotNull()).withColumns({n: F.col(f"_raw.{n}") for n in contract.names})
    return recovered, failing.select(*rejects.columns)


def reprocess_quarantine(
    spark: SparkSession, warehouse: Warehouse, snapshots: Iterable[date | str], contract: FeedContract = PLAYS
) -> None:
    """Conform landed event snapshots again, now with recovered rows.

    Only snapshots with such rows are replaced, in Silver and in quarantine.
    Everything is worked out from Bronze, so running it again changes nothing.
    Silver gets the column ``recovered``: whether the row had been rejected."""
    use_utc(spark)
    clean, rejects = split_valid(read_bronze(spark, warehouse.bronze(contract.name), contract, snapshots), contract)
    recovered, failing = recover_rejects(rejects, contract)
    concerned = [r[0] for r in recovered.select("snapshot_date").distinct().collect()]
    if not concerned:
        return
    rows = clean.withColumn("recovered", F.lit(False)).unionByName(recovered.withColumn("recovered", F.lit(True)))
    kept = dedup_latest(rows.where(F.col("snapshot_date").isin(concerned)), contract, ties=("recovered",))
    silver = kept.withColumn("event_date", event_date(F.col(contract.event_time)))
    overwrite_partitions(
        silver.select(*contract.names, "event_date", "recovered", "snapshot_date"), warehouse.silver(contract.name), concerned
    )
    overwrite_partitions(failing.where(F.col("snapshot_date").isin(concerned)), warehouse.quarantine(contract.name), concerned)


def read_recovered_plays(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Silver plays with ``recovered``, false in snapshots without such rows."""
    schema = silver_plays_schema().add("recovered", "boolean")
    return read_layer(spark, warehouse.silver(PLAYS.name), schema).select(
        *schema.fieldNames()[:-1], F.coalesce("recovered", F.lit(False)).alias("recovered")
    )


def apply_source_deletions(spark: SparkSession, warehouse: Warehouse, contract: FeedContract = USERS) -> None:
    """Close the history of users that the last two landed extracts lack, and
    republish it whole with the column ``deleted``.

    A user is in an extract when any row there has their key, rejected rows
    included. One missing extract alone deletes nobody."""
    use_utc(spark)
    path = warehouse.silver(contract.name)
    if scan_dimension(spark, path) is None:
        return
    extracts = sorted(landed_partitions(spark, warehouse.bronze(contract.name)))
    bronze = read_bronze(spark, warehouse.bronze(contract.name), contract)
    seen = bronze.groupBy(typed_column(contract, contract.key).alias(contract.key)).agg(
        F.max("snapshot_date").alias("last_seen")
    )
    publish_table(history.close_deleted(spark.read.parquet(path), seen, extracts), path)
