"""Rules, reasons, the split, and which of a key's rows stays."""

import datetime as dt
import itertools
import random

import pytest

from tests.conftest import rows
from tributary.contract import PLAYS, USERS
from tributary.operators.dedup import dedup_latest
from tributary.operators.quality import split_valid, tag_rejects

APRIL = dt.date(2026, 4, 2)
NOON = dt.datetime(2026, 4, 2, 12)
# One readable value for each type of contract field.
TEXT = {"bigint": "41", "int": "6", "timestamp": "2026-04-02 12:00:00", "string": "x"}


def bronze(spark, contract, changes):
    """Raw rows that pass every rule but for the given changes, numbered."""
    good = {f.name: TEXT[f.dtype] for f in contract.fields}
    schema = ", ".join(f"{name} string" for name in contract.names) + ", n int, snapshot_date date"
    return spark.createDataFrame([(*(good | c).values(), n, APRIL) for n, c in enumerate(changes)], schema)


def reasons(spark, contract, changes):
    return [r.reject_reason for r in tag_rejects(bronze(spark, contract, changes), contract).orderBy("n").collect()]


@pytest.mark.parametrize("contract", [PLAYS, USERS], ids=lambda c: c.name)
def test_the_first_missing_field_in_contract_order_is_named(spark, contract):
    required = [f.name for f in contract.fields if f.required]
    from_here_on = [dict.fromkeys(required[i:]) for i in range(len(required))]
    assert reasons(spark, contract, from_here_on) == [f"invalid required field: {name}" for name in required]
    optional = [f.name for f in contract.fields if not f.required and f.name != "ms_played"]
    assert reasons(spark, contract, [dict.fromkeys(optional)]) == [None]


def test_listening_time_must_be_an_integer_from_zero(spark):
    verdicts = {
        "0": None,
        "2147483647": None,
        "2147483648": "unparseable ms_played",
        "": "unparseable ms_played",
        "1e3": "unparseable ms_played",
        None: "unparseable ms_played",
        "-1": "ms_played out of range",
    }
    assert reasons(spark, PLAYS, [{"ms_played": text} for text in verdicts]) == list(verdicts.values())


def test_an_empty_text_is_a_value_but_an_empty_number_is_not(spark):
    assert reasons(spark, USERS, [{"email": ""}, {"user_id": ""}]) == [None, "invalid required field: user_id"]


def test_clean_rows_are_typed_and_rejects_keep_their_text(spark):
    clean, rejects = split_valid(bronze(spark, PLAYS, [{}, {"device_id": "tablet"}, {}]), PLAYS)
    assert [(r.play_id, r.played_at) for r in clean.collect()] == [(41, NOON)] * 2
    assert [(r.device_id, r.reject_reason) for r in rejects.collect()] == [("tablet", "invalid required field: device_id")]


def test_the_winner_is_the_first_by_the_whole_order(spark):
    """Rows drawn from few values tie on many columns; plain sorting says which
    row of each play and snapshot comes first."""
    draw = random.Random(5)
    late = NOON + dt.timedelta(hours=1)
    data = [
        (draw.randrange(6), draw.randrange(2), draw.randrange(2), draw.randrange(2), draw.choice([NOON, late]),
         draw.choice([NOON, late]), draw.choice([None, NOON, late]), draw.randrange(2), APRIL + dt.timedelta(draw.randrange(2)))
        for _ in range(400)
    ]

    def place(r):
        _, user, content, device, played, created, updated, ms, _ = r
        return -created.timestamp(), -ms, played, content, device, user, updated is not None, updated or NOON

    def group(r):
        return r[0], r[-1]

    expected = [min(g, key=place) for _, g in itertools.groupby(sorted(data, key=group), key=group)]
    schema = ", ".join(f"{f.name} {f.dtype}" for f in PLAYS.fields) + ", snapshot_date date"
    for parts in (1, 5):
        kept = dedup_latest(spark.createDataFrame(data, schema).repartition(parts), PLAYS)
        assert rows(kept.select(*PLAYS.names, "snapshot_date")) == rows(spark.createDataFrame(expected, schema))


def test_a_user_keeps_the_state_that_took_effect_last(spark):
    older, newer = NOON - dt.timedelta(days=9), NOON - dt.timedelta(days=2)
    schema = ", ".join(f"{f.name} {f.dtype}" for f in USERS.fields) + ", snapshot_date date"
    states = [(3, "z", "FR", "family", older, newer, APRIL), (3, "a", "FR", "free", older, None, APRIL)]
    assert [r.plan_tier for r in dedup_latest(spark.createDataFrame(states, schema), USERS).collect()] == ["family"]


def test_clean_rows_are_cast_once(spark):
    """The rules look at the typed values instead of casting the text again."""
    raw = spark.createDataFrame([], ", ".join(f"{n} string" for n in PLAYS.names) + ", snapshot_date date")
    plan = split_valid(raw, PLAYS)[0]._jdf.queryExecution().analyzed().toString()
    assert plan.count(" as timestamp)") == 3
