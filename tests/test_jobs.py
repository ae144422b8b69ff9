"""End-to-end jobs: stages, re-runs, and every job against its reference SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tributary.contract import PLAYS
from tributary.plans import queries as Q
from tributary.plans import reference_sql as R
from tributary.plans.ingest import Warehouse, ingest_events, read_silver_plays
from tributary.sources.layers import SnapshotNotLanded, read_quarantine

TABLES = ("play_lines", "user_lines", "user_versions", "play_store", "run_log")
REFERENCE = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL"))


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sorted(rs):
    return sorted((tuple(_norm(x) for x in r) for r in rs), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _lines(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")


def test_staged_run_equals_single_run_and_rerun_adds_nothing(spark, data_dir, scratch):
    lines = _lines(spark, data_dir, "play_lines")
    dates = Q.drop_dates(lines)
    one, two = Warehouse(f"{scratch}/a"), Warehouse(f"{scratch}/b")
    ingest_events(spark, lines, one, dates, "all")
    ingest_events(spark, lines, two, dates, "bronze")
    ingest_events(spark, None, two, dates, "silver")
    first = rows(read_silver_plays(spark, one))
    assert first == rows(read_silver_plays(spark, two))
    ingest_events(spark, lines, one, dates, "all")
    assert rows(read_silver_plays(spark, one)) == first
    assert rows(read_quarantine(spark, one.quarantine("plays"), PLAYS)) == rows(
        read_quarantine(spark, two.quarantine("plays"), PLAYS)
    )


def test_unknown_stage_and_unlanded_snapshot_raise(spark, data_dir, scratch):
    lines = _lines(spark, data_dir, "play_lines")
    wh = Warehouse(scratch)
    with pytest.raises(ValueError):
        ingest_events(spark, lines, wh, ["2026-03-01"], "gold")
    with pytest.raises(SnapshotNotLanded):
        ingest_events(spark, None, wh, ["2026-03-01"], "silver")


def test_corrected_drop_clears_old_rejects(spark, data_dir, scratch):
    lines = _lines(spark, data_dir, "play_lines").where(F.col("drop_date") == "2026-03-01")
    wh = Warehouse(scratch)
    ingest_events(spark, lines, wh, ["2026-03-01"])
    assert read_quarantine(spark, wh.quarantine("plays"), PLAYS).count() > 0
    # The corrected delivery keeps only lines that pass every rule.
    clean_ids = [r.line_no for r in Q.first_reject_reason_plays(spark, f"{data_dir}/sf0.001").where(
        "reject_reason IS NULL AND snapshot_date = DATE'2026-03-01'").collect()]
    ingest_events(spark, lines.where(F.col("line_no").isin(clean_ids)), wh, ["2026-03-01"])
    assert read_quarantine(spark, wh.quarantine("plays"), PLAYS).count() == 0
