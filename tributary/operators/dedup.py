"""Keep one row per key by a total order.

``row_number() == 1`` over a window partitioned by (snapshot, key) lets
Spark plan a partial ``WindowGroupLimit`` before the shuffle, so many copies
of one key are cut to one per map task before they move: a hot key costs a
local sort, not a skewed reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.contract import FeedContract
from tributary.functions.temporal import effective_at


def order_columns(contract: FeedContract) -> list[Column]:
    """The contract's winner order as sort expressions.

    Ascending keys put null first and descending keys put null last, so a
    missing optional value never outranks a present one at the top.
    """
    out = []
    for k in contract.winner_order:
        c = (
            effective_at(F.col("updated_at"), F.col("created_at"))
            if k.column == "__effective_at"
            else F.col(k.column)
        )
        out.append(c.desc_nulls_last() if k.descending else c.asc_nulls_first())
    return out


def order_value(contract: FeedContract) -> Column:
    """The winner order as one value, largest for the winner, so that an
    aggregate can keep it as rows arrive. For numbers and times only."""
    parts = []
    for k in contract.winner_order:
        c = F.unix_micros(k.column) if contract.field(k.column).dtype == "timestamp" else F.col(k.column)
        parts += [c] if k.descending else [c.isNull(), F.bitwise_not(c)]
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(parts)])


def dedup_latest(
    clean: DataFrame,
    contract: FeedContract,
    scope: tuple[str, ...] = ("snapshot_date",),
    ties: tuple[str, ...] = (),
) -> DataFrame:
    """One row per (``scope``, key): the first under the contract's order, then
    by the columns ``ties``.

    Rows still tied are equal in every column, so the result does not depend
    on input order or partitioning.
    """
    w = Window.partitionBy(*scope, contract.key).orderBy(*order_columns(contract), *ties)
    return (
        clean.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )
