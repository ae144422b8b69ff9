"""Who listens to what: reports on the audience over stored plays.

Trailing listeners and popular content are answered from summaries, one small
sketch a day or hour, that are stored once and combine to any longer period
without reading plays again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.groups import connected_groups

#: Log2 of a listener sketch's registers. With 2^16 (64 KB) the standard error is 0.4%.
LISTENER_REGISTERS = 16
#: Items that a content sketch follows; a count is off by at most 1/1000 of all plays in it.
FOLLOWED_ITEMS = 2000
#: Pairs of hashes that may show two items to be alike. At a similarity of 0.2, 98% of pairs share one.
BANDS = 96
#: Listeners of one item that are hashed in one task.
TOGETHER = 100_000
#: Minimum hashes kept in one row.
HASHES = 16


def listener_summaries(plays: DataFrame) -> DataFrame:
    """One sketch of the distinct listeners of each ``event_date``."""
    return plays.groupBy("event_date").agg(F.hll_sketch_agg("user_id", LISTENER_REGISTERS).alias("listeners"))


def trailing_listeners(summaries: DataFrame, windows: Iterable[int] = (7, 28)) -> DataFrame:
    """Distinct listeners in the days up to each date, for each window length.
    Days without plays have no summary and add nothing."""
    day = summaries.select("event_date", "listeners", F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    until = F.sequence("event_date", F.date_add("event_date", F.col("window_days") - 1))
    covered = day.select("window_days", "listeners", F.explode(until).alias("end_date"))
    ends = summaries.select(F.col("event_date").alias("end_date"))
    return covered.join(ends, "end_date", "left_semi").groupBy("end_date", "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double").alias("listeners_estimate")
    )


def content_summaries(plays: DataFrame) -> DataFrame:
    """The plays of each hour and a sketch of its most played content."""
    hour = F.date_trunc("hour", "played_at")
    return plays.groupBy(F.to_date("played_at").alias("play_date"), hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.expr(f"approx_top_k_accumulate(content_id, {FOLLOWED_ITEMS})").alias("items")
    )


def popular_content(summaries: DataFrame, share: float = 0.045) -> DataFrame:
    """Content with about that share or more of each hour's plays, by the
    summaries alone. The share is met within 0.1% of the hour's plays."""
    top = F.expr(f"approx_top_k_estimate(items, {int(1 / share) + 2})")
    return (
        summaries.select("hour_start", "plays", F.inline(top))
        .where(F.col("count") >= share * F.col("plays"))
        .select("hour_start", F.col("item").alias("content_id"), F.col("plays").alias("hour_plays"), F.col("count").cast("double").alias("plays_estimate"))
    )


def weekly_retention(plays: DataFrame) -> DataFrame:
    """Of the users who first listened in a week, how many listen in each later
    one. Weeks start on Monday."""
    week = F.to_date(F.date_trunc("week", "event_date"))
    users = plays.groupBy("user_id").agg(F.array_sort(F.collect_set(week)).alias("weeks"))
    first = F.get("weeks", F.lit(0))
    active = users.select(first.alias("cohort_week"), F.explode(F.transform("weeks", lambda w: (F.datediff(w, first) / 7).cast("int"))).alias("weeks_later"))
    counts = active.groupBy("cohort_week", "weeks_later").agg(F.count(F.lit(1)).alias("listeners"))
    # There is a row for each week of a cohort, so a window over these is small.
    cohort = F.max("listeners").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", cohort).select(
        "cohort_week", "weeks_later", "cohort_users", "listeners", (F.col("listeners") / F.col("cohort_users")).alias("retention")
    )


def unusual_hours(silver: DataFrame, dates: DataFrame, limit: float = 6.0) -> DataFrame:
    """Hours of each of the ``dates`` (column ``event_date``) whose plays lie far
    from what the day's level and the hour's season let expect.

    Medians keep an outage or a flood from moving the level and season that it is
    measured by. A play held by several snapshots counts once, as the latest has
    it. After counting, there are 24 rows for each date."""
    latest = silver.groupBy("play_id").agg(F.max(F.struct("snapshot_date", "played_at")).alias("p"))
    counts = latest.groupBy(F.to_date("p.played_at").alias("event_date"), F.hour("p.played_at").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    hours = dates.distinct().select("event_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    grid = hours.join(counts, ["event_date", "hour"], "left").withColumn("plays", F.coalesce("plays", F.lit(0).cast("long")))
    level = grid.withColumn("level", F.median("plays").over(Window.partitionBy("event_date")))
    relative = F.when(F.col("level") > 0, F.col("plays") / F.col("level"))
    season = F.coalesce(F.median(relative).over(Window.partitionBy("hour")), F.lit(0.0))
    expected = level.withColumn("expected", F.col("level") * season)
    spread = F.when(F.col("expected") < 1, F.lit(1.0)).otherwise(F.sqrt("expected"))
    off = expected.withColumn("deviation", (F.col("plays") - F.col("expected")) / spread)
    usual = F.median(F.abs("deviation")).over(Window.partitionBy(F.lit(1)))
    return off.select("event_date", "hour", "plays", "expected", "deviation", (F.abs("deviation") > limit * usual).alias("unusual"))


def shared_device_groups(plays: DataFrame) -> DataFrame:
    """Each user's group: all users connected by devices they played on.

    Every user of a device is linked to its smallest one only, so a device with
    very many users has as many links as users."""
    used = plays.select("device_id", "user_id").distinct()
    devices = used.groupBy("device_id").agg(F.min("user_id").alias("least"))
    links = used.join(devices, "device_id").select(F.col("user_id").alias("a"), F.col("least").alias("b"))
    groups = connected_groups(links)
    users = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users"))
    held = devices.join(groups, F.col("least") == F.col("id")).groupBy("group_id").agg(F.count(F.lit(1)).alias("group_devices"))
    return groups.join(users.join(held, "group_id"), "group_id").select(F.col("id").alias("user_id"), "group_id", "group_users", "group_devices")


def content_heard_together(plays: DataFrame, similarity: float = 0.2, min_listeners: int = 10) -> DataFrame:
    """Pairs of content that largely the same users hear, with the exact number of
    shared listeners and their share of all who heard either.

    Candidates are items that agree in a pair of minimum hashes over their
    listeners; a pair at the wanted similarity is missed in 2% of cases, one
    above it less often. So users who hear everything make no pairs by
    themselves. Candidates are then counted user by user.

    An item's listeners meet in one task, or in several if they are many, before
    they are hashed, so only one row of minima for each of these is kept."""
    heard = plays.select("content_id", "user_id").distinct()
    sizes = heard.groupBy("content_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_listeners)
    part = F.pmod(F.xxhash64("user_id"), F.ceil(F.col("n") / TOGETHER))
    some = heard.join(sizes, "content_id").withColumn("part", part).repartition("content_id", "part")
    some = some.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(2 * BANDS // HASHES - 1))))
    names = [f"h{i}" for i in range(HASHES)]
    hashes = [F.min(F.xxhash64("user_id", F.col("group") * HASHES + i)).alias(h) for i, h in enumerate(names)]
    least = some.groupBy("content_id", "n", "part", "group").agg(*hashes)
    least = least.groupBy("content_id", "n", "group").agg(*[F.min(h).alias(h) for h in names])
    keys = F.array(*[F.xxhash64("group", *pair) for pair in zip(names[::2], names[1::2])])
    bands = least.select("content_id", "n", F.posexplode(keys).alias("band", "key"))
    other = bands.select(F.col("content_id").alias("other"), F.col("n").alias("other_n"), "band", "key")
    smaller = (F.col("n") < F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("content_id") < F.col("other")))
    fits = F.col("n") >= similarity * F.col("other_n")  # else even a subset isn't similar enough
    pairs = bands.join(other, ["band", "key"]).where(smaller & fits).select("content_id", "n", "other", "other_n").distinct()
    theirs = heard.select(F.col("content_id").alias("other"), "user_id")
    shared = pairs.join(heard, "content_id").join(theirs, ["other", "user_id"]).groupBy("content_id", "n", "other", "other_n").agg(F.count(F.lit(1)).alias("shared_listeners"))
    alike = F.col("shared_listeners") / (F.col("n") + F.col("other_n") - F.col("shared_listeners"))
    return shared.withColumn("similarity", alike).where(F.col("similarity") >= similarity).select(
        F.least("content_id", "other").alias("content_a"), F.greatest("content_id", "other").alias("content_b"), "shared_listeners", "similarity"
    )
