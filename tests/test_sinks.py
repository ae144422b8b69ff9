"""Partition replacement, staged publishing and recovery."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from tributary.contract import VERSION_SCHEMA
from tributary.sinks.fs import Fs
from tributary.sinks.partitions import overwrite_partitions
from tributary.sources.layers import scan_dimension


def _ids(spark, path):
    return sorted(r[0] for r in spark.read.parquet(path).select("play_id").collect())


def test_overwrite_replaces_only_targets(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "2026-03-01"), (2, "2026-03-01"), (3, "2026-03-02")],
                               "play_id long, snapshot_date string")
    overwrite_partitions(df, path, ["2026-03-01", "2026-03-02"])
    overwrite_partitions(df, path, ["2026-03-01", "2026-03-02"])
    assert _ids(spark, path) == [1, 2, 3]
    overwrite_partitions(df.where("play_id = 1"), path, ["2026-03-01"])
    assert _ids(spark, path) == [1, 3]


def test_target_without_rows_is_cleared_and_readable(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "2026-03-01"), (3, "2026-03-02")], "play_id long, snapshot_date string")
    overwrite_partitions(df, path, ["2026-03-01", "2026-03-02"])
    overwrite_partitions(df.where("play_id = 1"), path, ["2026-03-01", "2026-03-02"])
    assert _ids(spark, path) == [1]
    assert Fs(spark).exists(f"{path}/snapshot_date=2026-03-02")
    empty = spark.createDataFrame([], "play_id long, snapshot_date string")
    fresh = f"{scratch}/empty"
    overwrite_partitions(empty, fresh, ["2026-03-05"])
    assert spark.read.parquet(fresh).count() == 0


def _history(spark, plan):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(1, "a", "PL", plan, t, t, None, True)], VERSION_SCHEMA)


def test_absent_is_first_load_and_unreadable_raises(spark, scratch):
    assert scan_dimension(spark, f"{scratch}/none") is None
    Fs(spark).mkdirs(f"{scratch}/broken")
    with pytest.raises(AnalysisException):
        scan_dimension(spark, f"{scratch}/broken")
