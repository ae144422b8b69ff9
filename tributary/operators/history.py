"""Type-2 slowly changing dimension operators.

A history is one row per version: the tracked attributes, ``created_at``,
``valid_from``, ``valid_to`` (null while open) and ``is_current``.

Every operator gathers a user's few versions and extract rows in one array,
with one shuffle, and works on it with built-in array functions. A user has
at most one row per extract and one version per change, and equal versions
are gathered once, so the arrays stay short whatever the number of users.

Arrays are sorted by a total order wherever the result depends on it, so the
same inputs always give the same versions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.contract import USERS, VERSION_COLUMNS, FeedContract
from tributary.functions.temporal import effective_at

KEY = USERS.key
TRACKED = USERS.tracked
# A version is identified by these columns; an incoming row equal to a
# stored version on all of them is a replay.
IDENTITY = (KEY, *TRACKED, "created_at", "valid_from")


def _ts_null() -> Column:
    return F.lit(None).cast("timestamp")


def candidates(
    incoming: DataFrame | None, stored: DataFrame | None, contract: FeedContract = USERS
) -> DataFrame:
    """Bag union of stored versions (validity stripped, their ``valid_to``
    kept as ``stored_valid_to`` for ordering) and incoming deduplicated rows
    stamped with their effective time. ``origin`` tells them apart."""
    parts = []
    if stored is not None:
        parts.append(
            stored.select(
                KEY, *TRACKED, "created_at", "valid_from",
                F.lit("stored").alias("origin"),
                F.lit(0).alias("origin_rank"),
                F.col("valid_to").alias("stored_valid_to"),
            )
        )
    if incoming is not None:
        parts.append(
            incoming.select(
                KEY, *TRACKED, "created_at",
                effective_at(F.col("updated_at"), F.col("created_at")).alias("valid_from"),
                F.lit("incoming").alias("origin"),
                F.lit(1).alias("origin_rank"),
                _ts_null().alias("stored_valid_to"),
            )
        )
    if not parts:
        raise ValueError("candidates need stored history, an incoming extract, or both")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _entry(valid_from: Column, valid_to: Column, rank: Column, row: Callable[[str], Column] = F.col) -> Column:
    """One element of a user's array. Its fields stand in sorting order:
    start; ``rank`` on a tie; then the stored end, open last; then the
    attributes and the creation time. Nulls come first."""
    return F.struct(
        valid_from.alias("valid_from"),
        rank.cast("int").alias("rank"),
        valid_to.isNull().alias("open"),
        valid_to.alias("valid_to"),
        *[row(c).alias(c) for c in (*TRACKED, "created_at")],
    )


def _stored_entry() -> Column:
    return _entry(F.col("valid_from"), F.col("valid_to"), F.lit(0))


def _incoming_entry(rank: Column) -> Column:
    return _entry(effective_at(F.col("updated_at"), F.col("created_at")), _ts_null(), rank)


def _with_instants(stored: DataFrame) -> DataFrame:
    """Stored times as instants, like those of extracts; tables written
    elsewhere may hold them without a zone."""
    return stored.withColumns({c: F.col(c).cast("timestamp") for c in ("created_at", "valid_from", "valid_to")})


def _equal(a: Column, b: Column, names: Iterable[str]) -> Column:
    return reduce(and_, [a[n].eqNullSafe(b[n]) for n in names])


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _changes(entries: Column) -> Column:
    """In order, the first entry and each whose tracked attributes differ from
    those before it (null equals null): A, A, B, A gives A, B, A."""
    return _with(
        F.sort_array(entries),
        lambda e: F.filter(e, lambda v, i: (i == 0) | ~_equal(v, F.get(e, i - 1), TRACKED)),
    )


def _chained(entries: Column) -> Column:
    """Sorted entries as stored versions, each valid until the next starts."""
    return _with(
        entries,
        lambda e: F.transform(
            e, lambda v, i: _entry(v["valid_from"], F.get(e, i + 1)["valid_from"], F.lit(0), v.getItem)
        ),
    )


def _as_rows(by_user: DataFrame, entries: Column) -> DataFrame:
    """One row per version from a frame with one array per user."""
    return by_user.select(KEY, F.explode(entries).alias("v")).select(
        KEY, "v.*", F.col("v.open").alias("is_current")
    ).select(*VERSION_COLUMNS)


def fold(stored: DataFrame | None, extracts: DataFrame, days: Iterable[str]) -> DataFrame:
    """Fold deduplicated extracts into stored history, day by day in the
    given order, or start a history when ``stored`` is None.

    Rows of ``extracts`` belong to the day in their ``snapshot_date``. In each
    step replays add nothing, unchanged observations open nothing, and damaged
    stored rows (repeats, two open versions, gaps) are repaired because every
    version's end is set anew. All days take one shuffle together."""
    day = F.col("snapshot_date")
    rows = extracts.select(KEY, F.struct(day.alias("day"), _incoming_entry(F.lit(1)).alias("entry")).alias("new"))
    if stored is not None:
        rows = rows.unionByName(_with_instants(stored).select(KEY, _stored_entry().alias("old")), allowMissingColumns=True)
    else:
        rows = rows.withColumn("old", F.lit(None).cast(rows.schema["new"].dataType["entry"].dataType))
    by_user = rows.groupBy(KEY).agg(F.collect_set("old").alias("old"), F.collect_set("new").alias("new"))

    def add_day(versions: Column, when: Column) -> Column:
        unseen = F.filter(
            "new",
            lambda n: (n["day"] == when)
            & ~F.exists(versions, lambda v: _equal(v, n["entry"], [c for c in IDENTITY if c != KEY])),
        )
        return _chained(_changes(F.concat(versions, F.transform(unseen, lambda n: n["entry"]))))

    steps = F.array(*[F.lit(d).cast("date") for d in days])
    return _as_rows(by_user, F.aggregate(steps, F.col("old"), add_day))


def merge(incoming: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Fold one deduplicated extract into stored history, or start one."""
    day = "1970-01-01"  # any day will do, for there is only one
    return fold(stored, incoming.withColumn("snapshot_date", F.lit(day).cast("date")), [day])


def first_load(incoming: DataFrame) -> DataFrame:
    return merge(incoming, None)


def revalidate(stored: DataFrame) -> DataFrame:
    """Recompute every stored row's end and current flag without collapsing
    anything: a repeated version becomes a zero-length version."""
    by_user = stored.groupBy(KEY).agg(F.collect_list(_stored_entry()).alias("old"))
    return _as_rows(by_user, _chained(F.sort_array("old")))


def repair(stored: DataFrame) -> DataFrame:
    """Collapse repeats and recompute validity: exactly one current version
    per key and contiguous versions. Repairing twice changes nothing."""
    by_user = stored.groupBy(KEY).agg(F.collect_set(_stored_entry()).alias("old"))
    return _as_rows(by_user, _chained(_changes(F.col("old"))))


def rebuild(stored: DataFrame | None, observations: DataFrame) -> DataFrame:
    """Rebuild history from stored versions and every extract at once.

    ``observations`` are deduplicated extract rows with ``snapshot_date``.
    Stored versions count as observed before every extract. Ordering by
    effective time, then observation date, makes the result independent of
    the order extracts were loaded in, and repeating an extract changes
    nothing.
    """
    seen = observations.select(KEY, _incoming_entry(F.unix_date("snapshot_date")).alias("entry"))
    if stored is not None:
        before_all = _entry(F.col("valid_from"), _ts_null(), F.lit(None))
        seen = _with_instants(stored).select(KEY, before_all.alias("entry")).unionByName(seen)
    by_user = seen.groupBy(KEY).agg(F.collect_set("entry").alias("entries"))
    return _as_rows(by_user, _chained(_changes(F.col("entries"))))


def history_order() -> list[Column]:
    """Reading order of a published history."""
    return [
        F.col("valid_from").asc_nulls_first(),
        F.col("valid_to").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in TRACKED],
        F.col("created_at").asc_nulls_first(),
        F.col("is_current").asc_nulls_first(),
    ]


def change_log(history: DataFrame) -> DataFrame:
    """One row per version that has a predecessor: when it took effect,
    which tracked attributes changed, and old and new country and plan."""
    w = Window.partitionBy(KEY).orderBy(*history_order())
    prev = {c: F.lag(c).over(w) for c in TRACKED}
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    changed = F.array_compact(
        F.array(*[F.when(~prev[c].eqNullSafe(F.col(c)), F.lit(c)) for c in TRACKED])
    )
    return (
        history.select(
            KEY,
            F.col("valid_from").alias("changed_at"),
            changed.alias("changed"),
            prev["country"].alias("old_country"),
            F.col("country").alias("new_country"),
            prev["plan_tier"].alias("old_plan_tier"),
            F.col("plan_tier").alias("new_plan_tier"),
            has_prev.alias("__has_prev"),
        )
        .where("__has_prev")
        .drop("__has_prev")
    )


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each key in effect at ``instant``; zero-length
    versions never match."""
    return history.where(
        (F.col("valid_from") <= instant)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))
    )


def current(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def close_deleted(history: DataFrame, seen: DataFrame, extracts: list[str]) -> DataFrame:
    """Every version, with ``deleted`` for the last one of users that the
    source has deleted, which is closed.

    ``seen`` has each key's ``last_seen`` extract, ``extracts`` all extract
    dates in order. Users missing from the last two are deleted, as of the first
    extract without them. Versions marked by an earlier call stay marked."""
    before = F.coalesce("deleted", F.lit(False)) if "deleted" in history.columns else F.lit(False)
    dates = F.array(*[F.lit(d).cast("date") for d in extracts])
    missed = F.filter(dates, lambda d: F.col("last_seen").isNull() | (d > F.col("last_seen")))
    gone = F.col("is_current") & (F.size(missed) >= min(2, len(extracts))) & (F.size(missed) > 0)
    end = F.greatest(F.get(missed, F.lit(0)).cast("timestamp"), "valid_from")
    return history.join(seen, KEY, "left").select(
        *[c for c in VERSION_COLUMNS if c not in ("valid_to", "is_current")],
        F.when(gone, end).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & ~gone).alias("is_current"),
        (before | gone).alias("deleted"),
    )
