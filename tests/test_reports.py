"""Jobs without a reference SQL, checked against brute force or round trips."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.conftest import rows
from tributary.contract import PLAYS
from tributary.plans import queries as Q
from tributary.plans import reports
from tributary.sinks.json_export import export_json_drop
from tributary.operators.quality import cast_to_contract
from tributary.sources.drops import parse_lines, read_drop_files


def test_approx_listeners_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.event_date: r.listeners for r in Q.daily_active_users(spark, folder).collect()}
    for r in Q.approx_daily_active_users(spark, folder).collect():
        assert abs(r.listeners_estimate - exact[r.event_date]) <= 0.05 * exact[r.event_date]


def test_quantiles_have_ranks_near_target(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    values = {}
    for r in Q.plays_silver(spark, folder).select("event_date", "ms_played").collect():
        values.setdefault(r.event_date, []).append(r.ms_played)
    for r in Q.approx_ms_played_quantiles(spark, folder).collect():
        xs = sorted(values[r.event_date])
        n = len(xs)
        assert r.plays == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_users_shares(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    silver = Q.plays_silver(spark, folder)
    total = silver.count()
    top = Q.heavy_users(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(abs(r.share - r.plays / total) < 1e-12 for r in top)
    assert all(a.plays >= b.plays for a, b in zip(top, top[1:]))


def test_export_round_trips_to_typed_rows(spark, data_dir, scratch):
    store = spark.read.parquet(f"{data_dir}/sf0.001/play_store.parquet")
    export_json_drop(store, PLAYS, f"{scratch}/out")
    dates = [str(r[0]) for r in store.select("snapshot_date").distinct().collect()]
    lines = read_drop_files(spark, f"{scratch}/out", dates)
    back = cast_to_contract(parse_lines(lines, PLAYS, keep=()), PLAYS)
    assert rows(back) == rows(store.select(*PLAYS.names))


def test_extract_diff_balances(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    per_day = {r.snapshot_date: r[1] for r in Q.users_extracts(spark, folder).groupBy("snapshot_date").count().collect()}
    for r in Q.extract_diff(spark, folder).collect():
        assert r.added + r.changed + r.touched + r.unchanged == per_day[r.snapshot_date]


def test_plays_with_version_keeps_every_play(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    enriched = Q.plays_with_user_version(spark, folder)
    assert enriched.count() == Q.plays_silver(spark, folder).count()
    assert enriched.select("snapshot_date", "play_id").distinct().count() == enriched.count()
    by_tier = reports.listening_by_plan_tier(enriched)
    assert by_tier.agg(F.sum("plays")).first()[0] == enriched.count()
    by_country = reports.listening_by_country(enriched)
    assert by_country.agg(F.sum("plays")).first()[0] == enriched.count()
    known = enriched.where("country IS NOT NULL").count()
    assert by_country.where("country IS NOT NULL").agg(F.sum("plays")).first()[0] == known
