"""Type-2 history: gate, merge, repair, rebuild and the audit."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import rows
from tributary.contract import VERSION_SCHEMA
from tributary.operators import history
from tributary.operators.audit import audit_history

EXTRACT = "user_id bigint, email string, country string, plan_tier string, created_at timestamp, updated_at timestamp, snapshot_date date"
T0 = dt.datetime(2026, 1, 10, 8)


def day(d):
    return dt.datetime(2026, 1, d)


def _extract(spark, rows_):
    return spark.createDataFrame(rows_, EXTRACT)


def test_first_load_then_change_gives_contiguous_versions(spark):
    d1 = _extract(spark, [(1, "a@example.com", "PL", "free", T0, None, dt.date(2026, 3, 1)),
                          (2, "b@example.com", "US", "free", T0, None, dt.date(2026, 3, 1))])
    h1 = history.first_load(d1)
    assert h1.where("is_current").count() == 2
    upgrade = dt.datetime(2026, 3, 2, 9)
    d2 = _extract(spark, [(1, "a@example.com", "PL", "premium", T0, upgrade, dt.date(2026, 3, 2)),
                          (2, "b@example.com", "US", "free", T0, None, dt.date(2026, 3, 2))])
    h2 = history.merge(d2, h1)
    user1 = sorted(((r.plan_tier, r.valid_from, r.valid_to, r.is_current) for r in h2.where("user_id = 1").collect()),
                   key=lambda t: t[1])
    assert user1 == [("free", T0, upgrade, False), ("premium", upgrade, None, True)]
    assert h2.where("user_id = 2").count() == 1
    # Re-applying the same extract opens nothing.
    assert rows(history.merge(d2, h2)) == rows(h2)
    assert all(r.ok for r in audit_history(h2).collect())


def test_gate_collapses_repeats_but_keeps_reverts(spark):
    vs = [(1, "a", "PL", s, T0, dt.datetime(2026, 1, d), None, False) for d, s in
          [(1, "A"), (2, "A"), (3, "B"), (4, "A")]]
    stored = spark.createDataFrame(vs, VERSION_SCHEMA)
    got = [r.plan_tier for r in history.repair(stored).orderBy("valid_from").collect()]
    assert got == ["A", "B", "A"]


def test_repair_fixes_damage_and_is_idempotent(spark):
    damaged = spark.createDataFrame(
        [
            (1, "a", "PL", "free", T0, day(1), day(5), False),
            (1, "a", "PL", "free", T0, day(1), day(5), False),  # stored twice
            (1, "a", "PL", "paid", T0, day(6), None, True),  # gap before it
            (2, "b", "US", "free", T0, day(1), None, True),
            (2, "b", "US", "paid", T0, day(3), None, True),  # two open versions
        ],
        VERSION_SCHEMA,
    )
    bad = {r.user_id: r.ok for r in audit_history(damaged).collect()}
    assert bad == {1: False, 2: False}
    fixed = history.repair(damaged)
    assert all(r.ok for r in audit_history(fixed).collect())
    assert rows(history.repair(fixed)) == rows(fixed)
    assert fixed.count() == 4


def test_one_pass_equals_a_merge_for_each_day(spark):
    """Users drawn from few states, with ties in time, gaps between extracts
    and damaged stored versions."""
    draw = random.Random(11)
    days = [dt.date(2026, 3, d) for d in range(1, 7)]
    seen = [
        (u, draw.choice("ab"), "PL", draw.choice(["free", "paid", None]), T0, draw.choice([None, day(20), day(21), day(22)]), d)
        for u in range(40) for d in days if draw.random() < 0.7
    ]
    old = [
        (u, draw.choice("ab"), "PL", draw.choice(["free", "paid"]), T0, draw.choice([T0, day(20), day(21)]),
         draw.choice([None, day(21), day(22)]), draw.random() < 0.5)
        for u in range(30) for _ in range(draw.randrange(4))
    ]
    extracts = _extract(spark, seen).checkpoint()
    stored = spark.createDataFrame(old + old[:9], VERSION_SCHEMA).checkpoint()
    for start in (stored, None):
        step = start
        for d in days:
            step = history.merge(extracts.where(F.col("snapshot_date") == F.lit(d)), step).checkpoint()
        folded = history.fold(start, extracts, [str(d) for d in days])
        assert rows(folded) == rows(step)
        assert all(r.ok for r in audit_history(folded).collect())


def test_revalidate_keeps_every_row(spark):
    stored = spark.createDataFrame(
        [(1, "a", "PL", "free", T0, day(1), None, True), (1, "a", "PL", "free", T0, day(1), None, True)],
        VERSION_SCHEMA,
    )
    out = history.revalidate(stored).collect()
    assert len(out) == 2
    assert sorted((r.valid_to is None) for r in out) == [False, True]


def test_rebuild_does_not_depend_on_load_order(spark):
    rows_ = [
        (1, "a", "PL", "A", T0, dt.datetime(2026, 3, 1), dt.date(2026, 3, 1)),
        (1, "a", "PL", "B", T0, dt.datetime(2026, 3, 2), dt.date(2026, 3, 2)),
        (1, "a", "PL", "A", T0, dt.datetime(2026, 3, 3), dt.date(2026, 3, 3)),
    ]
    a = history.rebuild(None, _extract(spark, rows_))
    b = history.rebuild(None, _extract(spark, list(reversed(rows_)) + rows_[:1]))
    assert rows(a) == rows(b)
    assert [r.plan_tier for r in a.orderBy("valid_from").collect()] == ["A", "B", "A"]


def test_change_log_and_as_of(spark):
    h = spark.createDataFrame(
        [
            (1, "a", "PL", "free", T0, dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 2), False),
            (1, "a", "DE", "premium", T0, dt.datetime(2026, 3, 2), None, True),
        ],
        VERSION_SCHEMA,
    )
    log = history.change_log(h).collect()
    assert len(log) == 1 and log[0].changed == ["country", "plan_tier"]
    assert (log[0].old_plan_tier, log[0].new_plan_tier) == ("free", "premium")
    at = history.as_of(h, F.lit("2026-03-01 00:00:00").cast("timestamp")).collect()
    assert [r.country for r in at] == ["PL"]
