"""Jobs on the built history and the run log, over a folder of small tables
whose expected rows are written out by hand."""

import datetime as dt
import json

import pytest

from tests.conftest import rows
from tributary.plans import queries as Q

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
START, CHANGE = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1, 12)
LINES = "file_name string, line_no int, drop_date date, line string"
LOG = "run_id long, feed string, snapshot_date string, stage string, ingested_at string, source string, requested_at timestamp, outcome string"


def _user(tier, updated=None):
    # A user made up for the test.
    return json.dumps({"user_id": "1", "email": "a@example.org", "country": "DE", "plan_tier": tier,
                       "created_at": "2026-01-01T00:00:00Z", "updated_at": updated})


def _play(n, user, at):
    # A play made up for the test.
    return json.dumps({"play_id": n, "user_id": user, "content_id": 5, "device_id": 6, "ms_played": 10 * n,
                       "played_at": at, "created_at": "2026-03-01T23:00:00Z"})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """User 1 goes from free to premium at noon; user 9 is unknown."""
    out = str(tmp_path_factory.mktemp("tables"))
    plays = [_play(1, 1, "2026-03-01T11:59:59Z"), _play(2, 1, "2026-03-01T12:00:00Z"), _play(3, 9, "2026-03-01T12:00:00Z")]
    versions = "user_id long, email string, country string, plan_tier string, created_at timestamp, valid_from timestamp, valid_to timestamp, is_current boolean"
    store = ("play_id long, user_id long, content_id int, device_id int, played_at timestamp, created_at timestamp,"
             "updated_at timestamp, ms_played int, event_date date, snapshot_date date")  # fmt: skip
    hour = lambda h: dt.datetime(2026, 3, 3, h)
    log = [
        (1, "plays", "2026-03-01", "silver", None, None, hour(1), None),  # nothing landed yet
        (2, "plays", "2026-03-01", "bronze", None, "s", hour(3), None),
        (3, "plays", "2026-03-02", "all", None, None, hour(4), None),  # no source: refused
        (4, "users", "2026-03-02", "all", None, "s", hour(1), None),
        (5, "users", "2026-03-01", "all", None, "s", hour(2), None),  # an older extract, late
        (6, "plays", "2026-03-01", "silver", None, None, hour(5), None),
    ]
    tables = {
        "play_lines": ([("p", i, D1, x) for i, x in enumerate(plays)], LINES),
        "user_lines": ([("u", 0, D1, _user("free")), ("v", 0, D2, _user("premium", "2026-03-01T12:00:00Z"))], LINES),
        "user_versions": ([(1, "a@example.org", "DE", "free", START, START, None, True)], versions),
        "play_store": ([(7, 1, 5, 6, START, START, None, 1, START.date(), d) for d in (dt.date(2026, 2, 28), D1)], store),
        "run_log": (log, LOG),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return out


def test_plays_meet_the_version_of_their_time(spark, folder):
    got = Q.plays_with_user_version(spark, folder).select("play_id", "plan_tier", "version_valid_from")
    assert rows(got) == [(1, "free", START), (2, "premium", CHANGE), (3, None, None)]
    by_tier = Q.listening_by_plan_tier(spark, folder).select("plan_tier", "plays", "ms_played")
    assert rows(by_tier) == [("free", 1, 10), ("premium", 1, 20), (None, 1, 30)]
    by_country = Q.listening_by_country(spark, folder).select("country", "plays", "ms_played")
    assert rows(by_country) == [("DE", 2, 30), (None, 1, 30)]


def test_plays_of_unknown_users_are_orphans(spark, folder):
    assert [r.user_id for r in Q.orphan_plays(spark, folder).collect()] == [9]


def test_history_shows_the_change(spark, folder):
    assert rows(Q.current_users(spark, folder).select("user_id", "plan_tier", "valid_from")) == [(1, "premium", CHANGE)]
    assert rows(Q.users_as_of(spark, folder).select("user_id", "plan_tier")) == [(1, "premium")]
    log = Q.user_change_log(spark, folder).select("user_id", "changed_at", "changed", "old_plan_tier", "new_plan_tier")
    assert rows(log) == [(1, CHANGE, ["plan_tier"], "free", "premium")]
    moves = [tuple(r) for r in Q.plan_transitions(spark, folder).collect()]
    assert len(moves) == 1 and {"free", "premium", 1, D1} <= set(moves[0])
