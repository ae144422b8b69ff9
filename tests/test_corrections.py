"""Corrections after ingestion, listening sessions and arrival lags."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tributary.contract import PLAYS
from tributary.functions.recovery import usual_form
from tributary.operators import history
from tributary.plans import corrections, reports
from tributary.plans import queries as Q
from tributary.plans.ingest import Warehouse, ingest_events
from tributary.sources.layers import read_quarantine

SILVER = "play_id long, user_id long, played_at timestamp, ms_played int, event_date date, snapshot_date date"


@pytest.mark.parametrize("text,dtype,due", [
    ("123.0", "int", "123"), (" 183.4e3 ", "int", "183400"), ("1500e-2", "bigint", "15"), ("0.00", "int", "0"),
    ("-2.0", "int", "-2"), ("1.5", "int", None), ("1.0000000000000000000001", "bigint", None), ("3e9", "int", None),
    ("3e9", "bigint", "3000000000"), (".5e1", "int", None), ("5.", "int", None), ("NaN", "int", None), (None, "int", None),
    ("03/14/2026 09:05", "timestamp", "2026-03-14 09:05:00"), ("14/03/2026 09:05", "timestamp", None),
])
def test_recovered_forms(spark, text, dtype, due):
    df = spark.createDataFrame([(text,)], "t string").select(usual_form(F.col("t"), dtype).try_cast(dtype).cast("string"))
    assert df.first()[0] == due


def test_rejected_plays_are_recovered_once(spark, scratch):
    # Plays made up for the test.
    def line(n, **other):
        play = {"play_id": f"{n}", "user_id": "1", "content_id": "2", "device_id": "3", "ms_played": "10",
                "played_at": "2026-03-01T10:00:00Z", "created_at": "2026-03-01T11:00:00Z"}
        return json.dumps(play | other)

    day = dt.date(2026, 3, 1)
    lines = [line(1), line(2, ms_played="1.5e2"), line(3, ms_played="1.5"), line(1, device_id="3.0"),
             line(4), line(4, device_id="3.0", ms_played="20"), "not json"]
    given = spark.createDataFrame([("f", i, day, x) for i, x in enumerate(lines)], "file_name string, line_no int, drop_date date, line string")
    wh = Warehouse(scratch)
    ingest_events(spark, given, wh, [day])
    assert read_quarantine(spark, wh.quarantine("plays"), PLAYS).count() == 5
    for _ in range(2):
        corrections.reprocess_quarantine(spark, wh, [day])
        got = corrections.read_recovered_plays(spark, wh).select("play_id", "ms_played", "recovered")
        assert rows(got) == [(1, 10, False), (2, 150, True), (4, 20, True)]
        left = read_quarantine(spark, wh.quarantine("plays"), PLAYS).select("play_id", "ms_played", "reject_reason")
        assert rows(left) == [("3", "1.5", "unparseable ms_played"), (None, None, "invalid required field: play_id")]


def test_deleted_users_are_closed(spark):
    start, end = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 9)
    stored = spark.createDataFrame(
        [(u, "e", "DE", "free", start, end if u == 4 else start, None, True) for u in (1, 2, 3, 4)],
        "user_id long, email string, country string, plan_tier string, created_at timestamp,"
        "valid_from timestamp, valid_to timestamp, is_current boolean",
    )
    day = lambda n: dt.date(2026, 3, n)
    seen = spark.createDataFrame([(1, day(4)), (2, day(3)), (4, day(1))], "user_id long, last_seen date")
    once = history.close_deleted(stored, seen, [str(day(n)) for n in (1, 2, 3, 4)])
    due = [(1, None, True, False), (2, None, True, False), (3, dt.datetime(2026, 3, 1), False, True), (4, end, False, True)]
    assert rows(once.select("user_id", "valid_to", "is_current", "deleted")) == due
    assert rows(history.close_deleted(once, seen, [str(day(n)) for n in (1, 2, 3, 4)])) == rows(once)


def test_sessions_equal_a_plain_walk(spark, data_dir):
    silver = Q.ingest_plays(spark, f"{data_dir}/sf0.001")
    latest = {}
    for r in silver.orderBy("snapshot_date").collect():
        latest[r.play_id] = r
    due, last = [], None
    for r in sorted(latest.values(), key=lambda r: (r.user_id, r.played_at)):
        end = r.played_at + dt.timedelta(milliseconds=r.ms_played)
        if last and last[0] == r.user_id and r.played_at <= last[2] + dt.timedelta(minutes=30):
            last[2:] = [max(last[2], end), last[3] + 1, last[4] + r.ms_played]
        else:
            last = [r.user_id, r.played_at, end, 1, r.ms_played]
            due.append(last)
    assert sorted(map(tuple, reports.listening_sessions(silver).collect())) == sorted(map(tuple, due))


def test_a_gap_of_exactly_the_limit_does_not_split(spark):
    at = lambda h, m, s=0: dt.datetime(2026, 3, 1, h, m, s)
    day = dt.date(2026, 3, 1)
    plays = [(1, 7, at(9, 29), 60_000), (2, 7, at(10, 0), 0), (3, 7, at(10, 30, 1), 5)]
    silver = spark.createDataFrame([(*p, day, day) for p in plays], SILVER)
    assert [r.plays for r in reports.listening_sessions(silver).orderBy("session_start").collect()] == [2, 1]


def test_lags_cover_all_plays(spark):
    day = lambda n: dt.date(2026, 3, n)
    silver = spark.createDataFrame([(i, 1, None, 0, day(e), day(5)) for i, e in enumerate((5, 5, 3, 6))], SILVER)
    assert rows(reports.late_arrival_lag_histogram(silver)) == [("plays", -1, 1, 0.25), ("plays", 0, 2, 0.75), ("plays", 2, 1, 1.0)]
