"""Feed jobs: land, conform and publish snapshots.

A job takes a frame of delivered lines (``file_name``, ``drop_date``,
``line``), the snapshots to process and a warehouse root. Transforms carry
``snapshot_date`` as a column, so one job processes any number of snapshots
in a single pass; a single snapshot is the special case.

Stages: ``all`` lands then conforms, ``bronze`` only lands, ``silver``
conforms from landed Bronze only and raises for a snapshot never landed.
Running ``bronze`` then ``silver`` equals ``all`` because ``all`` also
conforms from what it just landed rather than from the drop.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import use_utc
from tributary.contract import PLAYS, USERS, FeedContract
from tributary.functions.temporal import event_date, midnight
from tributary.operators import history
from tributary.operators.dedup import dedup_latest
from tributary.operators.quality import split_valid
from tributary.sinks.partitions import overwrite_partitions
from tributary.sinks.publish import publish_table
from tributary.sources.drops import parse_lines, stamp_provenance
from tributary.sources.layers import read_bronze, scan_dimension

STAGES = ("all", "bronze", "silver")

SILVER_PLAY_COLUMNS = (*PLAYS.names, "event_date", "snapshot_date")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze/{feed}"

    def bronze_stream(self, feed: str) -> str:
        """Lines as a stream lands them, by snapshot and batch."""
        return f"{self.root}/bronze_stream/{feed}"

    def silver(self, feed: str) -> str:
        return f"{self.root}/silver/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    def announced(self, feed: str) -> str:
        """Silver as readers of its changes were last told."""
        return f"{self.root}/announced/{feed}"

    def changes(self, feed: str) -> str:
        """Feeds of changes, numbered upwards."""
        return f"{self.root}/changes/{feed}"

    def facts(self, name: str) -> str:
        return f"{self.root}/facts/{name}"


def check_stage(stage: str | None) -> str:
    s = "all" if stage is None else stage
    if s not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    return s


def _dates(snapshots: Iterable[date | str]) -> list[str]:
    out = sorted({str(s) for s in snapshots})
    if not out:
        raise ValueError("no snapshot given")
    return out


def bronze_frame(
    lines: DataFrame,
    contract: FeedContract,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Scan lines and stamp provenance: the Bronze rows of each drop.

    ``ingested_at`` defaults to each snapshot's UTC midnight, a deterministic
    stamp so that re-runs are equal."""
    scanned = parse_lines(lines, contract, keep=("file_name", "drop_date"))
    stamp = midnight(F.col("drop_date")) if ingested_at is None else ingested_at
    return stamp_provenance(scanned, contract, stamp, F.col("file_name"), F.col("drop_date"))


def land(
    lines: DataFrame,
    contract: FeedContract,
    warehouse: Warehouse,
    snapshots: Iterable[date | str],
    ingested_at: Column | None = None,
) -> None:
    """Store the drops untyped, with provenance, as their snapshots' Bronze
    partitions; landing a drop again replaces only its partition."""
    dates = _dates(snapshots)
    wanted = lines.where(F.col("drop_date").isin([F.lit(d).cast("date") for d in dates]))
    overwrite_partitions(bronze_frame(wanted, contract, ingested_at), warehouse.bronze(contract.name), dates)


def conform_events(bronze: DataFrame, contract: FeedContract = PLAYS) -> tuple[DataFrame, DataFrame]:
    """Bronze rows to (Silver, rejects): split, keep one row per key per
    snapshot, and date each event by when it happened. A late event keeps its
    arrival snapshot."""
    clean, rejects = split_valid(bronze, contract)
    silver = dedup_latest(clean, contract).withColumn(
        "event_date", event_date(F.col(contract.event_time))
    )
    return silver.select(*contract.names, "event_date", "snapshot_date"), rejects


def conform_extract(bronze: DataFrame, contract: FeedContract = USERS) -> tuple[DataFrame, DataFrame]:
    """Bronze rows of extracts to (one clean row per key per snapshot, rejects)."""
    clean, rejects = split_valid(bronze, contract)
    return dedup_latest(clean, contract), rejects


def ingest_events(
    spark: SparkSession,
    lines: DataFrame | None,
    warehouse: Warehouse,
    snapshots: Iterable[date | str],
    stage: str | None = "all",
    ingested_at: Column | None = None,
    contract: FeedContract = PLAYS,
) -> None:
    """Run event snapshots through Bronze, Silver and quarantine.

    Silver and quarantine partitions of the snapshots are replaced whole,
    and cleared when they get no rows, so a re-run adds nothing and a
    corrected drop leaves no stale rows."""
    use_utc(spark)
    s = check_stage(stage)
    dates = _dates(snapshots)
    if s in ("all", "bronze"):
        if lines is None:
            raise ValueError(f"stage {s!r} needs the drop's lines")
        land(lines, contract, warehouse, dates, ingested_at)
    if s in ("all", "silver"):
        bronze = read_bronze(spark, warehouse.bronze(contract.name), contract, dates)
        silver, rejects = conform_events(bronze, contract)
        overwrite_partitions(silver, warehouse.silver(contract.name), dates)
        overwrite_partitions(rejects, warehouse.quarantine(contract.name), dates)


def merge_snapshots(
    spark: SparkSession,
    warehouse: Warehouse,
    bronze: DataFrame,
    snapshots: Iterable[date | str],
    contract: FeedContract = USERS,
) -> None:
    """Fold landed extracts, in date order, into the published history,
    republish it once, and replace the extracts' quarantine."""
    dates = _dates(snapshots)
    extracts, rejects = conform_extract(bronze, contract)
    stored = scan_dimension(spark, warehouse.silver(contract.name))
    publish_table(history.fold(stored, extracts, dates), warehouse.silver(contract.name))
    overwrite_partitions(rejects, warehouse.quarantine(contract.name), dates)


def ingest_dimension(
    spark: SparkSession,
    lines: DataFrame | None,
    warehouse: Warehouse,
    snapshots: Iterable[date | str],
    stage: str | None = "all",
    ingested_at: Column | None = None,
    contract: FeedContract = USERS,
) -> None:
    """Run extracts, in ascending date order, into the type-2 history.

    All extracts are landed in one write, then folded in one pass, and the
    history is republished through staging, so a failure at any point leaves a
    readable table and a retry loses nothing."""
    use_utc(spark)
    s = check_stage(stage)
    dates = _dates(snapshots)
    if s in ("all", "bronze"):
        if lines is None:
            raise ValueError(f"stage {s!r} needs the extract's lines")
        land(lines, contract, warehouse, dates, ingested_at)
    if s in ("all", "silver"):
        bronze = read_bronze(spark, warehouse.bronze(contract.name), contract, dates)
        merge_snapshots(spark, warehouse, bronze, dates, contract)


def read_silver_plays(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    from tributary.sinks.fs import Fs

    path = warehouse.silver(PLAYS.name)
    if not Fs(spark).exists(path):
        return spark.createDataFrame([], silver_plays_schema())
    return spark.read.schema(silver_plays_schema()).parquet(path).select(*SILVER_PLAY_COLUMNS)


def silver_plays_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            *PLAYS.typed_schema().fields,
            T.StructField("event_date", T.DateType()),
            T.StructField("snapshot_date", T.DateType()),
        ]
    )
