"""Reports over published layers: Silver plays, the user history, Bronze,
quarantine and the raw line stream.

Each report is a function of DataFrames, so it runs the same on a published
table or on a frame computed in the same job. Aggregations group by small
keys (dates, hours, feeds) and rely on map-side partial aggregation, so a
hot user or content item never concentrates rows in one task. Top-k reports
use ``orderBy().limit()``, which Spark runs as a per-partition top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.contract import PLAYS, USERS, FeedContract
from tributary.functions.temporal import effective_at
from tributary.operators import history
from tributary.operators.quality import REASON
from tributary.operators.skew import salted_join
from tributary.sources.drops import is_blank, is_json_object


def _long_sum(c: str) -> Column:
    return F.sum(F.col(c).cast("long"))


# ---------------------------------------------------------------- plays


def daily_plays_with_late(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("event_date") < F.col("snapshot_date")).alias("late_plays"),
        _long_sum("ms_played").alias("ms_played"),
    )


def late_arrival_matrix(silver: DataFrame) -> DataFrame:
    return silver.groupBy("snapshot_date", "event_date").agg(
        F.count(F.lit(1)).alias("plays")
    ).select(
        "snapshot_date",
        "event_date",
        F.datediff("snapshot_date", "event_date").cast("int").alias("lag_days"),
        "plays",
    )


def late_arrival_lag_histogram(silver: DataFrame) -> DataFrame:
    """Plays by whole days between happening and arriving, and the share of all
    plays that a reprocessing window of that many days covers."""
    lags = silver.groupBy(F.lit("plays").alias("feed"), F.datediff("snapshot_date", "event_date").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    feed = Window.partitionBy("feed")  # one row per lag
    return lags.withColumn("covered_share", F.sum("plays").over(feed.orderBy("lag_days")) / F.sum("plays").over(feed))


def listening_sessions(silver: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's plays in sessions. A play sent again in a later drop counts
    once, as that drop has it."""
    latest = silver.groupBy("play_id").agg(F.max(F.struct("snapshot_date", "user_id", "played_at", "ms_played")).alias("p"))
    return sessions_of(latest.select("p.user_id", "p.played_at", "p.ms_played"), gap_minutes)


def sessions_of(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Plays in sessions: one that starts more than the gap after everything
    before it has ended opens a new one.

    Plays are first joined within each hour, then these few pieces are joined
    per user, so no task holds all plays of a very busy user."""

    def join_up(plays: DataFrame, *by: str) -> DataFrame:
        earlier = Window.partitionBy(*by).orderBy("session_start", "session_end")
        ended = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("session_start") > ended + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
        numbered = plays.withColumn("_opens", opens.cast("int")).withColumn(
            "_session", F.sum("_opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
        )
        return numbered.groupBy(*by, "_session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            _long_sum("plays").alias("plays"), _long_sum("ms_played").alias("ms_played"),
        ).drop("_session")

    pieces = plays.select(
        "user_id",
        F.date_trunc("hour", "played_at").alias("hour"),
        F.col("played_at").alias("session_start"),
        F.timestamp_micros(F.unix_micros("played_at") + F.col("ms_played").cast("long") * 1000).alias("session_end"),
        F.lit(1).alias("plays"),
        "ms_played",
    )
    return join_up(join_up(pieces, "user_id", "hour").drop("hour"), "user_id")


def daily_active_users(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_daily_active_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct listeners; ``rsd`` 1% keeps the estimate well
    inside 5% of the exact count, with a fixed-size sketch per date."""
    return silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_estimate"),
    )


def approx_ms_played_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketch quantiles; each returned value occurs in the
    data and its rank is within ``n / accuracy`` of the target."""
    q = F.percentile_approx("ms_played", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
        .select(
            "event_date",
            "plays",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def hourly_plays(silver: DataFrame) -> DataFrame:
    return silver.groupBy("event_date", F.hour("played_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), _long_sum("ms_played").alias("ms_played")
    )


def top_content_by_listening(silver: DataFrame, k: int = 100) -> DataFrame:
    per = silver.groupBy("content_id").agg(
        _long_sum("ms_played").alias("ms_played"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    top = per.orderBy(F.col("ms_played").desc(), F.col("content_id").asc()).limit(k)
    w = Window.orderBy(F.col("ms_played").desc(), F.col("content_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "content_id", "ms_played", "plays", "listeners"
    )


def heavy_users(silver: DataFrame, k: int = 20) -> DataFrame:
    per = silver.groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))
    total = per.agg(F.sum("plays")).scalar()
    top = per.orderBy(F.col("plays").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "plays",
        (F.col("plays") / total).cast("double").alias("share"),
    )


def cross_snapshot_duplicate_plays(silver: DataFrame) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in PLAYS.names if c != "play_id"])
    return (
        silver.groupBy("play_id")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
            F.count_distinct(payload).alias("__variants"),
        )
        .where(F.col("snapshots") > 1)
        .select(
            "play_id", "snapshots", "first_snapshot", "last_snapshot",
            (F.col("__variants") > 1).alias("differs"),
        )
    )


def conflicting_copies(
    clean: DataFrame, kept: DataFrame, contract: FeedContract, kept_column: str, kept_alias: str
) -> DataFrame:
    """Keys sent more than once as clean rows within a snapshot: copies,
    distinct rows over the typed fields (null equals null), and a column of
    the row deduplication kept."""
    key = ["snapshot_date", contract.key]
    row = F.struct(*[F.col(c) for c in contract.names])
    dups = (
        clean.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("distinct_rows"))
        .where(F.col("copies") >= 2)
    )
    winners = kept.select(*key, F.col(kept_column).alias(kept_alias))
    return dups.join(winners, key, "left").select(*key, "copies", "distinct_rows", kept_alias)


# ------------------------------------------------------------- layers


def dedup_balance(tagged_bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per snapshot: Bronze rows = Silver rows + rejects + dedup losers."""
    b = tagged_bronze.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected_rows"),
        F.count_if(F.col(REASON).isNull()).alias("clean_rows"),
    )
    s = silver.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    return (
        b.join(s, "snapshot_date", "left")
        .withColumn("silver_rows", F.coalesce("silver_rows", F.lit(0).cast("long")))
        .select(
            "snapshot_date", "bronze_rows", "rejected_rows", "clean_rows", "silver_rows",
            (F.col("clean_rows") - F.col("silver_rows")).alias("dedup_losers"),
        )
    )


def quarantine_rate(tagged_bronze: DataFrame, feed: str) -> DataFrame:
    return tagged_bronze.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected_rows"),
    ).select(
        F.lit(feed).alias("feed"),
        "snapshot_date",
        "bronze_rows",
        "rejected_rows",
        (F.col("rejected_rows") / F.col("bronze_rows")).cast("double").alias("reject_rate"),
    )


def reject_reason_counts(quarantine: DataFrame, feed: str) -> DataFrame:
    return quarantine.groupBy("snapshot_date", REASON).agg(
        F.count(F.lit(1)).alias("rejects")
    ).select(F.lit(feed).alias("feed"), "snapshot_date", REASON, "rejects")


def profile_feed_layer(layer: DataFrame, feed: str) -> DataFrame:
    """Counts per snapshot plus the feed's total (snapshot_date null)."""
    return layer.rollup("snapshot_date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), "snapshot_date", "rows"
    )


# ---------------------------------------------------------------- lines


def corrupt_line_report(lines: DataFrame, feed: str) -> DataFrame:
    blank, corrupt = F.col("blank"), F.col("corrupt")
    # Through ``inline`` each line is parsed once, however often the flags are used.
    flags = F.struct(
        is_blank(F.col("line")).alias("blank"),
        (~is_blank(F.col("line")) & ~is_json_object(F.col("line"))).alias("corrupt"),
    )
    flagged = lines.select("file_name", "drop_date", "line_no", F.inline(F.array(flags)))
    return flagged.groupBy("file_name").agg(
        F.min("drop_date").alias("drop_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(corrupt).alias("corrupt_lines"),
        F.min(F.when(corrupt, F.col("line_no"))).alias("first_corrupt_line"),
    ).select("file_name", F.lit(feed).alias("feed"), "drop_date", "lines", "blank_lines",
             "corrupt_lines", "first_corrupt_line")


def unknown_key_report(lines: DataFrame, contract: FeedContract) -> DataFrame:
    """Top-level keys outside the contract, per drop: lines having the key,
    and lines where its value is not null. Only unknown keys are exploded,
    so the cost is proportional to the drift, not to every key."""
    known = F.array(*[F.lit(n) for n in contract.names])
    objs = lines.where(~is_blank(F.col("line")) & is_json_object(F.col("line")))
    entries = F.from_json("line", "map<string,string>")
    unknown = F.array_distinct(F.array_except(F.map_keys("entries"), known))
    exploded = objs.select("drop_date", F.inline(F.array(F.struct(entries.alias("entries"))))).select(
        "drop_date", "entries", F.explode(unknown).alias("key_name")
    )
    value = F.try_element_at("entries", F.col("key_name"))
    return exploded.groupBy("drop_date", "key_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(value.isNotNull()).alias("non_null_lines"),
    ).select(F.lit(contract.name).alias("feed"), "drop_date", "key_name", "lines", "non_null_lines")


# ------------------------------------------------------------ extracts


def _neighbour_dates(dates: list[str]) -> tuple[Column, Column]:
    """Literal maps from each drop date to the previous and next one."""
    ds = sorted(dates)
    prev_pairs, next_pairs = [], []
    for a, b in zip(ds, ds[1:]):
        next_pairs += [F.lit(a).cast("date"), F.lit(b).cast("date")]
        prev_pairs += [F.lit(b).cast("date"), F.lit(a).cast("date")]
    empty = F.create_map().cast("map<date,date>")
    return (
        F.create_map(*prev_pairs) if prev_pairs else empty,
        F.create_map(*next_pairs) if next_pairs else empty,
    )


def extract_diff(extracts: DataFrame, drop_dates: list[str]) -> DataFrame:
    """Compare each extract with the previous drop's: added, removed,
    changed, touched (same attributes, other effective time), unchanged.

    One window per user over its (at most one per drop) rows replaces a full
    outer join of consecutive extracts."""
    prev_map, next_map = _neighbour_dates(drop_dates)
    w = Window.partitionBy(USERS.key).orderBy("snapshot_date")
    state = F.struct(*[F.col(c) for c in USERS.tracked])
    eff = effective_at(F.col("updated_at"), F.col("created_at"))
    rows = extracts.select(
        USERS.key, "snapshot_date",
        state.alias("state"), eff.alias("eff"),
    ).select(
        "*",
        F.lag("snapshot_date").over(w).alias("prev_seen"),
        F.lead("snapshot_date").over(w).alias("next_seen"),
        F.lag("state").over(w).alias("prev_state"),
        F.lag("eff").over(w).alias("prev_eff"),
    )
    prev_drop = F.element_at(prev_map, F.col("snapshot_date"))
    next_drop = F.element_at(next_map, F.col("snapshot_date"))
    continued = prev_drop.isNotNull() & F.col("prev_seen").eqNullSafe(prev_drop)
    same_state = F.col("state").eqNullSafe(F.col("prev_state"))
    same_eff = F.col("eff").eqNullSafe(F.col("prev_eff"))
    today = rows.where(prev_drop.isNotNull()).select(
        "snapshot_date",
        F.when(~continued, 1).alias("a"),
        F.when(continued & ~same_state, 1).alias("c"),
        F.when(continued & same_state & ~same_eff, 1).alias("t"),
        F.when(continued & same_state & same_eff, 1).alias("u"),
        F.lit(None).cast("int").alias("r"),
    )
    gone = rows.where(
        next_drop.isNotNull() & ~F.col("next_seen").eqNullSafe(next_drop)
    ).select(
        next_drop.alias("snapshot_date"),
        *[F.lit(None).cast("int").alias(x) for x in ("a", "c", "t", "u")],
        F.lit(1).alias("r"),
    )
    firsts = sorted(drop_dates)[1:]
    return (
        today.unionByName(gone)
        .where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in firsts]))
        .groupBy("snapshot_date")
        .agg(
            F.count("a").alias("added"),
            F.count("r").alias("removed"),
            F.count("c").alias("changed"),
            F.count("t").alias("touched"),
            F.count("u").alias("unchanged"),
        )
    )


def vanished_users(extracts: DataFrame, drop_dates: list[str]) -> DataFrame:
    """Users present in a drop and absent from the next one, with the first
    later drop they are present in again."""
    _, next_map = _neighbour_dates(drop_dates)
    w = Window.partitionBy(USERS.key).orderBy("snapshot_date")
    seen = extracts.select(USERS.key, "snapshot_date").distinct()
    nxt = F.lead("snapshot_date").over(w)
    next_drop = F.element_at(next_map, F.col("snapshot_date"))
    return (
        seen.select(USERS.key, "snapshot_date", nxt.alias("returned_on"))
        .where(next_drop.isNotNull() & ~F.col("returned_on").eqNullSafe(next_drop))
        .select(USERS.key, F.col("snapshot_date").alias("last_seen"), "returned_on")
    )


# ------------------------------------------------------------- history


def plan_transitions(history_df: DataFrame) -> DataFrame:
    log = history.change_log(history_df)
    return (
        log.where(~F.col("old_plan_tier").eqNullSafe(F.col("new_plan_tier")))
        .groupBy(
            F.to_date("changed_at").alias("change_date"),
            F.col("old_plan_tier").alias("from_plan"),
            F.col("new_plan_tier").alias("to_plan"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def orphan_plays(silver: DataFrame, history_df: DataFrame) -> DataFrame:
    """Users with Silver plays but no version in the history. Plays are
    aggregated per user first (map-side), so the anti join moves one row per
    user whatever the skew."""
    per_user = silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min("played_at").alias("first_played_at")
    )
    known = history_df.select(USERS.key).distinct()
    return per_user.join(known, "user_id", "left_anti")


def with_user_version(plays: DataFrame, history_df: DataFrame, spread_by: list[str], counted: DataFrame | None = None) -> DataFrame:
    """``plays`` with the country, plan and start of the user's version in effect
    when each happened; null when there was none.

    An as-of join: equality on ``user_id`` plus ``valid_from <= played_at <
    valid_to``. Hot users are salted (see ``operators.skew``) so a user with a
    large share of all plays is split across tasks."""
    versions = history_df.select(
        "user_id",
        F.col("country").alias("country"),
        F.col("plan_tier").alias("plan_tier"),
        F.col("valid_from").alias("version_valid_from"),
        F.col("valid_to").alias("__valid_to"),
    )
    cond = (F.col("version_valid_from") <= F.col("played_at")) & (
        F.col("__valid_to").isNull() | (F.col("__valid_to") > F.col("played_at"))
    )
    return salted_join(plays, versions, "user_id", cond, "left", spread_by=spread_by, counted=counted).drop("__valid_to")


def plays_with_user_version(silver: DataFrame, history_df: DataFrame) -> DataFrame:
    """Attach the user's version in effect when each play happened."""
    plays = silver.select("snapshot_date", "play_id", "user_id", "played_at", "ms_played")
    return with_user_version(plays, history_df, ["snapshot_date", "play_id"]).select(
        "snapshot_date", "play_id", "user_id", "played_at", "ms_played",
        "country", "plan_tier", "version_valid_from",
    )


def listening_by_plan_tier(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(F.to_date("played_at").alias("event_date"), "plan_tier").agg(
        F.count(F.lit(1)).alias("plays"),
        _long_sum("ms_played").alias("ms_played"),
        F.count_distinct("user_id").alias("listeners"),
    )


def listening_by_country(enriched: DataFrame) -> DataFrame:
    """Daily plays, listening time and listeners by the country each user
    had when playing (null for plays without a matching version)."""
    return enriched.groupBy(F.to_date("played_at").alias("event_date"), "country").agg(
        F.count(F.lit(1)).alias("plays"),
        _long_sum("ms_played").alias("ms_played"),
        F.count_distinct("user_id").alias("listeners"),
    )
