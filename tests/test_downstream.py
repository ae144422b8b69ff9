"""Feeds of changes and the published facts."""

import datetime as dt

from tests.conftest import rows
from tributary.plans import downstream
from tributary.plans import queries as Q
from tributary.plans.erasure import erase_user
from tributary.plans.ingest import Warehouse, read_silver_plays, silver_plays_schema
from tributary.sinks.partitions import overwrite_partitions

DAYS = ["2026-03-01", "2026-03-02"]


def _plays(spark, *given):
    """Plays made up for the test, from (play, user, length, snapshot)."""
    at = dt.datetime(2026, 3, 1, 5)
    made = [(p, u, 1, 1, at, at, None, ms, at.date(), dt.date.fromisoformat(d)) for p, u, ms, d in given]
    return spark.createDataFrame(made, silver_plays_schema())


def test_feed_tells_each_change_once_and_rebuilds_the_table(spark, scratch):
    wh = Warehouse(scratch)
    publish = lambda plays, dates=DAYS: overwrite_partitions(plays, wh.silver("plays"), dates)
    publish(_plays(spark, (1, 7, 10, DAYS[0]), (2, 7, None, DAYS[0]), (3, 8, 30, DAYS[0]), (4, 8, 40, DAYS[1])))
    before = read_silver_plays(spark, wh)
    assert {r.change for r in downstream.announce_changes(spark, wh, DAYS).collect()} == {"insert"}
    before = spark.createDataFrame(before.collect(), before.schema)
    # Play 1 changes, 2 stays with its null, 3 moves to the other snapshot, 4 goes.
    publish(_plays(spark, (1, 7, 11, DAYS[0]), (2, 7, None, DAYS[0]), (3, 8, 30, DAYS[1])))
    feed = downstream.announce_changes(spark, wh, DAYS)
    told = {(r.play_id, str(r.snapshot_date), r.change, r.ms_played) for r in feed.collect()}
    assert told == {(1, DAYS[0], "update", 11), (3, DAYS[0], "delete", 30), (3, DAYS[1], "insert", 30), (4, DAYS[1], "delete", 40)}
    after = rows(read_silver_plays(spark, wh))
    once = downstream.apply_feed(before, feed)
    assert rows(once) == after and rows(downstream.apply_feed(once, feed)) == after
    assert downstream.announce_changes(spark, wh, DAYS).count() == 0


def test_erased_user_is_in_no_feed(spark, scratch):
    wh = Warehouse(scratch)
    overwrite_partitions(_plays(spark, (1, 7, 10, DAYS[0]), (2, 8, 20, DAYS[1])), wh.silver("plays"), DAYS)
    downstream.announce_changes(spark, wh, DAYS)
    removed = {(r.layer, str(r.snapshot_date)): r.removed_rows for r in erase_user(spark, wh, 7).collect()}
    assert removed[("announced_plays", DAYS[0])] == 1 and removed[("changes_plays", "None")] == 1
    for path in (wh.announced("plays"), wh.changes("plays"), wh.silver("plays")):
        assert [r.user_id for r in spark.read.parquet(path).collect()] == [8]
    assert downstream.announce_changes(spark, wh, DAYS).count() == 0


def test_facts_are_replaced_when_a_play_moves_to_another_day(spark, data_dir, scratch):
    wh, history = Warehouse(scratch), Q.user_versions(spark, f"{data_dir}/sf0.001")
    overwrite_partitions(_plays(spark, (1, 7, 10, DAYS[0])), wh.silver("plays"), DAYS)
    first = downstream.publish_listening_facts(spark, wh, history).collect()
    assert rows(downstream.publish_listening_facts(spark, wh, history)) == [tuple(r) for r in first]
    again = _plays(spark, (1, 7, 12, DAYS[1])).selectExpr("* except (played_at)", "played_at + interval 1 day as played_at")
    overwrite_partitions(again, wh.silver("plays"), DAYS[1:])
    assert [(r.play_id, str(r.event_date), r.ms_played) for r in downstream.publish_listening_facts(spark, wh, history).collect()] == [(1, DAYS[1], 12)]
