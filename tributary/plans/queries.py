"""Named jobs over a folder of source tables.

Each function takes a session and a folder holding the source tables
(``play_lines``, ``user_lines``, ``user_versions``, ``play_store``,
``run_log`` as Parquet) and returns a DataFrame. Jobs that write take a
fresh warehouse under the session's shared checkpoint folder, run the real
pipeline into it, and return what they wrote, read back.

Source tables:

* ``play_lines`` / ``user_lines``: delivered drop files, one row per line
  (``file_name``, ``line_no``, ``drop_date``, ``line``);
* ``user_versions``: the type-2 user history published before the drops;
* ``play_store``: Silver play partitions published by earlier runs;
* ``run_log``: requested entry-point invocations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.contract import PLAYS, USERS, VERSION_COLUMNS
from tributary.functions.casts import to_long, to_timestamp
from tributary.functions.temporal import effective_at, event_date
from tributary.operators import history
from tributary.operators.audit import audit_history, profile_layer
from tributary.operators.dedup import dedup_latest
from tributary.operators.quality import (
    cast_to_contract,
    range_reason,
    reject_reason,
    required_reason,
    split_valid,
    tag_rejects,
)
from tributary.plans import audience, corrections, downstream, erasure, reports
from tributary.plans.ingest import (
    SILVER_PLAY_COLUMNS,
    Warehouse,
    bronze_frame,
    conform_events,
    conform_extract,
    ingest_dimension,
    ingest_events,
    land,
    read_silver_plays,
)
from tributary.session import scratch_root, use_utc
from tributary.sinks.json_export import export_json_drop as write_json_drop
from tributary.sinks.partitions import overwrite_partitions
from tributary.sources.drops import parse_lines
from tributary.sources.layers import read_bronze, read_quarantine, scan_dimension as load_dimension

FIRST_DROP = "2026-03-01"
BRONZE_REPLAY_SNAPSHOT = "2026-03-04"
ERASED_USER = 9000042
AS_OF_INSTANT = "2026-03-05 00:00:00"


# ------------------------------------------------------------ inputs


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def play_lines(spark, folder):
    return table(spark, folder, "play_lines")


def user_lines(spark, folder):
    return table(spark, folder, "user_lines")


def user_versions(spark, folder):
    return table(spark, folder, "user_versions").select(*VERSION_COLUMNS)


def drop_dates(lines: DataFrame) -> list[str]:
    """The drop dates present in a lines table (one per delivered day, so a
    short list)."""
    return sorted(str(r[0]) for r in lines.select("drop_date").distinct().collect())


def plays_bronze(spark, folder) -> DataFrame:
    """Bronze rows of every plays drop, stamped with the default stamp."""
    return bronze_frame(play_lines(spark, folder), PLAYS)


def users_bronze(spark, folder) -> DataFrame:
    return bronze_frame(user_lines(spark, folder), USERS)


def plays_silver(spark, folder) -> DataFrame:
    """Silver plays as the ingestion job computes them, in one pass."""
    return conform_events(plays_bronze(spark, folder))[0]


def users_clean(spark, folder) -> DataFrame:
    return split_valid(users_bronze(spark, folder), USERS)[0]


def users_extracts(spark, folder) -> DataFrame:
    """One clean row per user per extract."""
    return dedup_latest(users_clean(spark, folder), USERS)


def built_history(spark, folder) -> DataFrame:
    """The user history after folding every extract, in date order, into
    the stored history (the result of the users ingestion job)."""
    lines = user_lines(spark, folder)
    extracts = conform_extract(bronze_frame(lines, USERS))[0]
    return history.fold(user_versions(spark, folder), extracts, drop_dates(lines))


def _warehouse(spark, name: str) -> Warehouse:
    return Warehouse(scratch_root(spark, name))


def _first_drop(df: DataFrame) -> DataFrame:
    return df.where(F.col("snapshot_date") == F.lit(FIRST_DROP).cast("date"))


# ------------------------------------------------------ scan and type


def scan_plays_drop(spark, folder):
    return parse_lines(play_lines(spark, folder), PLAYS)


def scan_users_drop(spark, folder):
    return parse_lines(user_lines(spark, folder), USERS)


def stamp_provenance(spark, folder):
    return bronze_frame(user_lines(spark, folder), USERS)


def cast_plays_to_contract(spark, folder):
    return cast_to_contract(scan_plays_drop(spark, folder), PLAYS)


def cast_users_to_contract(spark, folder):
    return cast_to_contract(scan_users_drop(spark, folder), USERS)


def check_required_plays(spark, folder):
    return scan_plays_drop(spark, folder).select(
        "file_name", "line_no", required_reason(PLAYS).alias("required_reason")
    )


def check_range_ms_played(spark, folder):
    return scan_plays_drop(spark, folder).select(
        "file_name", "line_no", F.col("ms_played").alias("ms_played_raw"),
        range_reason(PLAYS).alias("range_reason"),
    )


def first_reject_reason_plays(spark, folder):
    return scan_plays_drop(spark, folder).select(
        "file_name", "line_no", F.col("drop_date").alias("snapshot_date"),
        reject_reason(PLAYS).alias("reject_reason"),
    )


def first_reject_reason_users(spark, folder):
    return scan_users_drop(spark, folder).select(
        "file_name", "line_no", F.col("drop_date").alias("snapshot_date"),
        reject_reason(USERS).alias("reject_reason"),
    )


def split_valid_plays(spark, folder):
    return split_valid(plays_bronze(spark, folder), PLAYS)[0]


def split_valid_users(spark, folder):
    return users_clean(spark, folder)


def dedup_plays(spark, folder):
    return dedup_latest(split_valid_plays(spark, folder), PLAYS)


def dedup_users(spark, folder):
    return users_extracts(spark, folder)


def derive_event_date(spark, folder):
    played = to_timestamp(F.col("played_at"))
    return (
        scan_plays_drop(spark, folder)
        .select("file_name", "line_no", played.alias("played_at"), F.col("drop_date").alias("snapshot_date"))
        .where(F.col("played_at").isNotNull())
        .select(
            "file_name", "line_no", "played_at",
            event_date(F.col("played_at")).alias("event_date"),
            "snapshot_date",
            (event_date(F.col("played_at")) < F.col("snapshot_date")).alias("late"),
        )
    )


def effective_timestamp(spark, folder):
    created = to_timestamp(F.col("created_at"))
    updated = to_timestamp(F.col("updated_at"))
    return (
        scan_users_drop(spark, folder)
        .where(created.isNotNull())
        .select(
            "file_name", "line_no", to_long(F.col("user_id")).alias("user_id"),
            effective_at(updated, created).alias("effective_at"),
        )
    )


# --------------------------------------------------- duplicates, plays


def conflicting_play_copies(spark, folder):
    clean = split_valid_plays(spark, folder)
    kept = dedup_latest(clean, PLAYS)
    return reports.conflicting_copies(clean, kept, PLAYS, "ms_played", "kept_ms_played")


def extract_duplicate_users(spark, folder):
    clean = users_clean(spark, folder)
    kept = dedup_latest(clean, USERS)
    return reports.conflicting_copies(clean, kept, USERS, "plan_tier", "kept_plan_tier")


def cross_snapshot_duplicate_plays(spark, folder):
    return reports.cross_snapshot_duplicate_plays(plays_silver(spark, folder))


def daily_plays_with_late(spark, folder):
    return reports.daily_plays_with_late(plays_silver(spark, folder))


def late_arrival_matrix(spark, folder):
    return reports.late_arrival_matrix(plays_silver(spark, folder))


def late_arrival_lag_histogram(spark, folder):
    return reports.late_arrival_lag_histogram(plays_silver(spark, folder))


def listening_sessions(spark, folder):
    return reports.listening_sessions(plays_silver(spark, folder))


def daily_active_users(spark, folder):
    return reports.daily_active_users(plays_silver(spark, folder))


def approx_daily_active_users(spark, folder):
    return reports.approx_daily_active_users(plays_silver(spark, folder))


def approx_ms_played_quantiles(spark, folder):
    return reports.approx_ms_played_quantiles(plays_silver(spark, folder))


def hourly_plays(spark, folder):
    return reports.hourly_plays(plays_silver(spark, folder))


def top_content_by_listening(spark, folder):
    return reports.top_content_by_listening(plays_silver(spark, folder))


def heavy_users(spark, folder):
    return reports.heavy_users(plays_silver(spark, folder))


# ------------------------------------------------------------- layers


def profile_bronze_plays(spark, folder):
    return profile_layer(plays_bronze(spark, folder))


def profile_bronze_users(spark, folder):
    return profile_layer(users_bronze(spark, folder))


def profile_silver_plays(spark, folder):
    return profile_layer(plays_silver(spark, folder))


def _rejects(spark, folder, contract):
    bronze = plays_bronze(spark, folder) if contract is PLAYS else users_bronze(spark, folder)
    return split_valid(bronze, contract)[1]


def profile_quarantine(spark, folder):
    return reports.profile_feed_layer(_rejects(spark, folder, PLAYS), "plays").unionByName(
        reports.profile_feed_layer(_rejects(spark, folder, USERS), "users")
    )


def reject_reason_counts(spark, folder):
    return reports.reject_reason_counts(_rejects(spark, folder, PLAYS), "plays").unionByName(
        reports.reject_reason_counts(_rejects(spark, folder, USERS), "users")
    )


def quarantine_rate_by_snapshot(spark, folder):
    return reports.quarantine_rate(tag_rejects(plays_bronze(spark, folder), PLAYS), "plays").unionByName(
        reports.quarantine_rate(tag_rejects(users_bronze(spark, folder), USERS), "users")
    )


def dedup_balance(spark, folder):
    bronze = plays_bronze(spark, folder)
    return reports.dedup_balance(tag_rejects(bronze, PLAYS), conform_events(bronze)[0])


# -------------------------------------------------------------- lines


def corrupt_line_report(spark, folder):
    return reports.corrupt_line_report(play_lines(spark, folder), "plays").unionByName(
        reports.corrupt_line_report(user_lines(spark, folder), "users")
    )


def unknown_key_report(spark, folder):
    return reports.unknown_key_report(play_lines(spark, folder), PLAYS).unionByName(
        reports.unknown_key_report(user_lines(spark, folder), USERS)
    )


# ----------------------------------------------------------- extracts


def extract_diff(spark, folder):
    return reports.extract_diff(users_extracts(spark, folder), drop_dates(user_lines(spark, folder)))


def vanished_users(spark, folder):
    return reports.vanished_users(users_extracts(spark, folder), drop_dates(user_lines(spark, folder)))


# -------------------------------------------------------- type-2 users


def _candidate_frame(spark, folder):
    return history.candidates(_first_drop(users_extracts(spark, folder)), user_versions(spark, folder))


def scd2_candidates(spark, folder):
    return _candidate_frame(spark, folder).select(
        "user_id", "email", "country", "plan_tier", "created_at", "valid_from", "origin"
    )


def scd2_change_gate(spark, folder):
    """The versions that a merge of the first extract keeps, without their ends."""
    return scd2_merge(spark, folder).select(*history.IDENTITY)


def scd2_validity(spark, folder):
    return history.revalidate(user_versions(spark, folder))


def scd2_merge(spark, folder):
    return history.merge(_first_drop(users_extracts(spark, folder)), user_versions(spark, folder))


def scd2_first_load(spark, folder):
    return history.first_load(_first_drop(users_extracts(spark, folder)))


def audit_scd2(spark, folder):
    return audit_history(user_versions(spark, folder))


def audit_built_history(spark, folder):
    return audit_history(built_history(spark, folder))


def current_users(spark, folder):
    return history.current(built_history(spark, folder)).select(
        "user_id", "email", "country", "plan_tier", "created_at", "valid_from"
    )


def users_as_of(spark, folder):
    return history.as_of(built_history(spark, folder), F.lit(AS_OF_INSTANT).cast("timestamp")).select(
        "user_id", "email", "country", "plan_tier", "created_at", "valid_from"
    )


def user_change_log(spark, folder):
    return history.change_log(built_history(spark, folder))


def plan_transitions(spark, folder):
    return reports.plan_transitions(built_history(spark, folder))


def orphan_plays(spark, folder):
    return reports.orphan_plays(plays_silver(spark, folder), built_history(spark, folder))


def plays_with_user_version(spark, folder):
    return reports.plays_with_user_version(ingest_plays(spark, folder), built_history(spark, folder))


def listening_by_plan_tier(spark, folder):
    return reports.listening_by_plan_tier(plays_with_user_version(spark, folder))


def listening_by_country(spark, folder):
    return reports.listening_by_country(plays_with_user_version(spark, folder))


# ------------------------------------------------------- writing jobs


def ingest_plays(spark, folder):
    lines = play_lines(spark, folder)
    wh = _warehouse(spark, "ingest-plays")
    ingest_events(spark, lines, wh, drop_dates(lines), "all")
    return read_silver_plays(spark, wh)


def land_plays_bronze(spark, folder):
    lines = play_lines(spark, folder)
    wh = _warehouse(spark, "land-plays")
    land(lines, PLAYS, wh, drop_dates(lines))
    return read_bronze(spark, wh.bronze(PLAYS.name), PLAYS)


def conform_plays_from_bronze(spark, folder):
    lines = play_lines(spark, folder)
    dates = drop_dates(lines)
    wh = _warehouse(spark, "conform-plays")
    ingest_events(spark, lines, wh, dates, "bronze")
    ingest_events(spark, None, wh, dates, "silver")
    return read_silver_plays(spark, wh)


def scan_bronze_snapshot(spark, folder):
    lines = play_lines(spark, folder)
    wh = _warehouse(spark, "bronze-snapshot")
    land(lines, PLAYS, wh, drop_dates(lines))
    return read_bronze(spark, wh.bronze(PLAYS.name), PLAYS, [BRONZE_REPLAY_SNAPSHOT])


def write_quarantine_plays(spark, folder):
    lines = play_lines(spark, folder)
    wh = _warehouse(spark, "quarantine-plays")
    ingest_events(spark, lines, wh, drop_dates(lines), "all")
    return read_quarantine(spark, wh.quarantine(PLAYS.name), PLAYS)


def write_quarantine_users(spark, folder):
    lines = user_lines(spark, folder)
    dates = drop_dates(lines)
    wh = _warehouse(spark, "quarantine-users")
    land(lines, USERS, wh, dates)
    rejects = split_valid(read_bronze(spark, wh.bronze(USERS.name), USERS, dates), USERS)[1]
    overwrite_partitions(rejects, wh.quarantine(USERS.name), dates)
    return read_quarantine(spark, wh.quarantine(USERS.name), USERS)


def _store_plays(spark, folder, wh: Warehouse) -> list[str]:
    """Put the stored plays into a warehouse; returns their snapshots."""
    store = table(spark, folder, "play_store").select(*SILVER_PLAY_COLUMNS)
    dates = drop_dates(store.withColumnRenamed("snapshot_date", "drop_date"))
    overwrite_partitions(store, wh.silver(PLAYS.name), dates)
    return dates


def overwrite_plays_partitions(spark, folder):
    wh = _warehouse(spark, "overwrite-plays")
    _store_plays(spark, folder, wh)
    overwrite_partitions(plays_silver(spark, folder), wh.silver(PLAYS.name), drop_dates(play_lines(spark, folder)))
    return read_silver_plays(spark, wh)


def plays_change_feed(spark, folder):
    """Announce the stored plays, ingest every drop, and announce what that
    changed."""
    lines = play_lines(spark, folder)
    wh, dates = _warehouse(spark, "change-feed"), drop_dates(lines)
    downstream.announce_changes(spark, wh, _store_plays(spark, folder, wh))
    ingest_events(spark, lines, wh, dates, "all")
    return downstream.announce_changes(spark, wh, dates)


def land_users_bronze(spark, folder):
    lines = user_lines(spark, folder)
    wh = _warehouse(spark, "land-users")
    land(lines, USERS, wh, drop_dates(lines))
    return read_bronze(spark, wh.bronze(USERS.name), USERS)


def reprocess_quarantined_plays(spark, folder):
    """Ingest every plays drop, then recover what was rejected for its form."""
    lines = play_lines(spark, folder)
    dates = drop_dates(lines)
    wh = _warehouse(spark, "reprocess-plays")
    ingest_events(spark, lines, wh, dates, "all")
    corrections.reprocess_quarantine(spark, wh, dates)
    return corrections.read_recovered_plays(spark, wh)


def export_json_drop(spark, folder):
    """Export the stored plays table as JSON-lines drops and read the files
    back: one line per row under its snapshot's folder."""
    store = table(spark, folder, "play_store")
    wh = _warehouse(spark, "export-plays")
    out = f"{wh.root}/export/plays"
    write_json_drop(store, PLAYS, out)
    back = spark.read.text(out)
    return back.select(
        F.col("drop_date").alias("export_date"),
        F.get_json_object("value", "$.play_id").cast("bigint").alias("play_id"),
        F.col("value").alias("line"),
    )


# ------------------------------------------------------- the audience


def _stored(spark, summaries: DataFrame, name: str, by: str) -> DataFrame:
    """Summaries as a table with a partition for each day, which later runs can
    replace alone; read back."""
    path = f"{_warehouse(spark, name).root}/summaries"
    summaries.write.partitionBy(by).parquet(path)
    return spark.read.parquet(path)


def trailing_active_listeners(spark, folder):
    """Weekly and monthly listeners for every day, from daily summaries."""
    days = audience.listener_summaries(overwrite_plays_partitions(spark, folder))
    return audience.trailing_listeners(_stored(spark, days, "listener-summaries", "event_date"))


def popular_content_by_hour(spark, folder):
    """Content with a large share of an hour's plays, from hourly summaries."""
    hours = audience.content_summaries(overwrite_plays_partitions(spark, folder))
    return audience.popular_content(_stored(spark, hours, "content-summaries", "play_date"))


def weekly_retention(spark, folder):
    return audience.weekly_retention(overwrite_plays_partitions(spark, folder))


def unusual_hours(spark, folder):
    dates = play_lines(spark, folder).select(F.col("drop_date").alias("event_date"))
    return audience.unusual_hours(plays_silver(spark, folder), dates)


def shared_device_groups(spark, folder):
    return audience.shared_device_groups(overwrite_plays_partitions(spark, folder))


def content_heard_by_same_users(spark, folder):
    return audience.content_heard_together(overwrite_plays_partitions(spark, folder))


# ------------------------------------------------------------ run log

