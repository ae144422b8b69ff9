"""Groups of connected things: from links between ids to the smallest id reachable.

Each round turns every neighbourhood into a star: first each id's larger
neighbours are linked to the smallest one around, then its smaller ones are. Links
never become more, and even long chains end after few rounds. Minima are
aggregated before they are shuffled, so an id with very many links is no burden
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import scratch_root
from tributary.sinks.fs import Fs


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, group_id)`` for every id in ``links`` (``a``, ``b``): the smallest
    id that can be reached from it. Rounds are written to the shared checkpoint
    folder, which cuts their lineage."""
    spark, root, made = links.sparkSession, scratch_root(links.sparkSession, "groups"), []

    def written(df: DataFrame) -> DataFrame:
        made.append(f"{root}/{len(made)}")
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    was = None
    while (now := digest(stars)) != was:
        was = now
        around = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = around.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least"))
        wide = written(around.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        inner = wide.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = written(inner.unionByName(least.withColumnRenamed("least", "low")).distinct())
        for old in made[:-1]:
            Fs(spark).delete(old)
    return ids.join(stars, F.col("id") == F.col("high"), "left").select("id", F.coalesce("low", "id").alias("group_id"))
