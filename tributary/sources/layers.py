"""Reading stored layers back: Bronze snapshots, quarantine, the dimension."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.contract import CORRUPT_COLUMN, VERSION_COLUMNS, VERSION_SCHEMA, FeedContract
from tributary.sinks.fs import Fs
from tributary.sinks.partitions import landed_partitions
from tributary.sinks.publish import restore_if_interrupted


class SnapshotNotLanded(LookupError):
    """A snapshot was asked for that was never written to the layer."""


def bronze_schema(contract: FeedContract) -> T.StructType:
    return T.StructType(
        [
            *contract.raw_schema(CORRUPT_COLUMN).fields,
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("snapshot_date", T.DateType()),
        ]
    )


def quarantine_schema(contract: FeedContract) -> T.StructType:
    b = bronze_schema(contract).fields
    return T.StructType(
        [*b[:-1], T.StructField("reject_reason", T.StringType()), b[-1]]
    )


def read_layer(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    snapshots: Iterable[date | str] | None = None,
    *,
    require_landed: bool = True,
) -> DataFrame:
    """Read a snapshot-partitioned layer with a fixed schema.

    With ``snapshots``, only those partitions are read (the filter on the
    partition column prunes folders at planning time) and, when
    ``require_landed``, a snapshot never written raises instead of silently
    giving no rows. A landed empty snapshot is valid and gives no rows.
    """
    wanted = None if snapshots is None else sorted({str(s) for s in snapshots})
    if wanted is not None and require_landed:
        landed = landed_partitions(spark, path)
        missing = [s for s in wanted if s not in landed]
        if missing:
            raise SnapshotNotLanded(f"not landed in {path}: {', '.join(missing)}")
    if not Fs(spark).exists(path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    if wanted is not None:
        df = df.where(F.col("snapshot_date").isin([F.lit(s).cast("date") for s in wanted]))
    return df


def read_bronze(
    spark: SparkSession, path: str, contract: FeedContract, snapshots=None
) -> DataFrame:
    return read_layer(spark, path, bronze_schema(contract), snapshots)


def read_quarantine(
    spark: SparkSession, path: str, contract: FeedContract, snapshots=None
) -> DataFrame:
    return read_layer(spark, path, quarantine_schema(contract), snapshots, require_landed=False)


def scan_dimension(spark: SparkSession, path: str) -> DataFrame | None:
    """Load stored history for a merge.

    Returns None when no table exists (a first load). A backup left by an
    interrupted publish is restored first. A path that exists but holds no
    readable table raises (Spark's ``AnalysisException``) rather than being
    taken for a first load, which would overwrite the only copy of history.
    """
    restore_if_interrupted(spark, path)
    if not Fs(spark).exists(path):
        return None
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in VERSION_SCHEMA.fields]
    ).select(*VERSION_COLUMNS)
