"""Reports on the audience, against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tests.conftest import rows
from tributary.operators.groups import connected_groups
from tributary.plans import audience
from tributary.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def plays(spark, folder):
    return Q.overwrite_plays_partitions(spark, folder).collect()


def test_trailing_listeners_are_within_two_percent(spark, folder, plays):
    by_day = defaultdict(set)
    for p in plays:
        by_day[p.event_date].add(p.user_id)
    got = {(r.end_date, r.window_days): r.listeners_estimate for r in Q.trailing_active_listeners(spark, folder).collect()}
    assert set(got) == {(d, n) for d in by_day for n in (7, 28)}
    for (end, n), estimate in got.items():
        exact = len(set().union(*(by_day.get(end - dt.timedelta(i), set()) for i in range(n))))
        assert abs(estimate - exact) <= 0.02 * exact


def test_popular_content_is_found_in_every_hour(spark, folder, plays):
    by_hour = defaultdict(Counter)
    for p in plays:
        by_hour[p.played_at.replace(minute=0, second=0, microsecond=0)][p.content_id] += 1
    got = {(r.hour_start, r.content_id): r for r in Q.popular_content_by_hour(spark, folder).collect()}
    shares = {(h, c): n / items.total() for h, items in by_hour.items() for c, n in items.items()}
    assert {k for k, s in shares.items() if s >= 0.05} <= set(got) <= {k for k, s in shares.items() if s >= 0.04}
    for (h, c), r in got.items():
        assert r.hour_plays == by_hour[h].total() and abs(r.plays_estimate - by_hour[h][c]) <= 0.1 * by_hour[h][c]


def test_summaries_of_very_many_items_stay_exact_enough(spark):
    at = dt.datetime(2026, 3, 1, 5)
    wide = spark.range(300000).selectExpr("cast(if(id % 20 < 1, 7, id) as int) as content_id", "timestamp'2026-03-01 05:10:00' as played_at")
    got = audience.popular_content(audience.content_summaries(wide.repartition(9))).collect()
    assert [(r.hour_start, r.content_id, r.hour_plays) for r in got] == [(at, 7, 300000)]
    assert abs(got[0].plays_estimate - 15000) < 1500


def test_users_of_shared_devices_are_grouped(spark, folder, plays):
    links, root = {(p.user_id, p.device_id) for p in plays}, {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for user, device in links:
        root[top(("u", user))] = top(("d", device))
    members, devices = defaultdict(set), defaultdict(set)
    for user, device in links:
        members[top(("u", user))].add(user)
        devices[top(("u", user))].add(device)
    due = {u: (min(us), len(us), len(devices[g])) for g, us in members.items() for u in us}
    assert {r.user_id: tuple(r)[1:] for r in Q.shared_device_groups(spark, folder).collect()} == due


def test_groups_of_chains_stars_and_single_ids(spark):
    ids = random.Random(1).sample(range(10**6), 300)
    links = [*zip(ids[:149], ids[1:150]), *((ids[150], x) for x in ids[151:299]), (ids[299], ids[299])]
    got = {r.id: r.group_id for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: min(part) for part in (ids[:150], ids[150:299], ids[299:]) for x in part}


def _pairs(heard):
    """Pairs of items with at least 10 listeners each and a similarity of 0.2, by comparing all."""
    items = sorted((c, us) for c, us in heard.items() if len(us) >= 10)
    shared = {(a, b): (len(x & y), len(x & y) / len(x | y)) for i, (a, x) in enumerate(items) for b, y in items[i + 1 :]}
    return {k: v for k, v in shared.items() if v[1] >= 0.2}


def test_content_heard_by_the_same_users(spark, folder, plays):
    rng, heard = random.Random(3), defaultdict(set)
    for item in range(120):  # groups of items with fans of their own, and one user who hears everything
        fans = range(40 * (item // 4), 40 * (item // 4) + 40)
        heard[item] |= {1, *rng.sample(fans, rng.choice([8, 20, 30])), *rng.sample(range(5000), 3)}
    rows = [(c, u) for c, us in heard.items() for u in us]
    made_up = spark.createDataFrame(rows + rows[:99], "content_id int, user_id long")
    given = defaultdict(set)
    for p in plays:
        given[p.content_id].add(p.user_id)
    for due, df in ((_pairs(heard), audience.content_heard_together(made_up)), (_pairs(given), Q.content_heard_by_same_users(spark, folder))):
        got = {(r.content_a, r.content_b): (r.shared_listeners, r.similarity) for r in df.collect()}
        assert got.items() <= due.items() and len(got) >= 0.9 * len(due)
    assert len(_pairs(heard)) > 100


def test_listeners_hashed_in_several_tasks_give_the_same_pairs(spark, monkeypatch):
    # Plays made up for the test.
    plays = spark.createDataFrame([(c, u) for c in range(4) for u in range(c, 30)], "content_id int, user_id long")
    whole = rows(audience.content_heard_together(plays))
    monkeypatch.setattr(audience, "TOGETHER", 7)
    assert rows(audience.content_heard_together(plays)) == whole and len(whole) == 6
