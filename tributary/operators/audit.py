"""Checks and counts over stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.history import KEY, history_order


def audit_history(history: DataFrame) -> DataFrame:
    """Per key: versions, current rows, open rows, broken links (a non-last
    version whose end is null or is not the next start), whether the last
    version is open and current, and ``ok`` when all hold."""
    w = Window.partitionBy(KEY).orderBy(*history_order())
    nxt = F.lead("valid_from").over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    rows = history.select(
        KEY,
        "is_current",
        "valid_to",
        is_last.alias("is_last"),
        nxt.alias("next_from"),
    )
    broken = (~F.col("is_last")) & (
        F.col("valid_to").isNull() | ~F.col("valid_to").eqNullSafe(F.col("next_from"))
    )
    last_open = F.col("is_last") & F.col("valid_to").isNull() & F.coalesce(F.col("is_current"), F.lit(False))
    out = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("current_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
        F.count_if(broken).alias("broken_links"),
        F.max(last_open).alias("last_open"),
    )
    ok = (
        (F.col("current_rows") == 1)
        & (F.col("open_rows") == 1)
        & (F.col("broken_links") == 0)
        & F.col("last_open")
    )
    return out.withColumn("ok", ok)


def profile_layer(layer: DataFrame, by: str = "snapshot_date") -> DataFrame:
    """Row count per ``by`` value plus one total row with ``by`` null.

    ``rollup`` computes both in one aggregation with map-side partial counts.
    """
    return (
        layer.rollup(by)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(by, "rows")
    )
