"""Typing and validation: cast, check, give one reason, split.

Every rule is a column expression, so a row is classified in one projection
and both sides of the split come from the same tagged frame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.contract import FeedContract
from tributary.functions.casts import cast_as

REASON = "reject_reason"


def typed_column(contract: FeedContract, name: str) -> Column:
    f = contract.field(name)
    return cast_as(F.col(name), f.dtype)


def cast_to_contract(df: DataFrame, contract: FeedContract, carry: tuple[str, ...] = ()) -> DataFrame:
    """Exactly the contract's columns, in order and typed; bad values become
    null. ``carry`` columns (for example ``snapshot_date``) are kept after."""
    return df.select(
        *[typed_column(contract, n).alias(n) for n in contract.names], *carry
    )


def _already_typed(contract: FeedContract, name: str) -> Column:
    return F.col(name)


def required_rules(contract: FeedContract, typed: Callable = typed_column) -> list[Column]:
    """One rule per required field, in contract order: a typed field fails
    when missing or uncastable, a string field only when missing."""
    rules = []
    for f in contract.fields:
        if not f.required:
            continue
        value = F.col(f.name) if f.dtype == "string" else typed(contract, f.name)
        rules.append(F.when(value.isNull(), F.lit(f"invalid required field: {f.name}")))
    return rules


def range_rules(contract: FeedContract, typed: Callable = typed_column) -> list[Column]:
    """Integer rules with their own messages: unparseable, then out of range."""
    rules = []
    for r in contract.range_rules:
        value = typed(contract, r.field)
        rules.append(F.when(value.isNull(), F.lit(f"unparseable {r.field}")))
        rules.append(F.when(value < F.lit(r.minimum), F.lit(f"{r.field} out of range")))
    return rules


def required_reason(contract: FeedContract) -> Column:
    return F.coalesce(*required_rules(contract), F.lit(None).cast("string"))


def range_reason(contract: FeedContract) -> Column:
    return F.coalesce(*range_rules(contract), F.lit(None).cast("string"))


def reject_reason(contract: FeedContract, typed: Callable = typed_column) -> Column:
    """The first failing rule's message, or null for a clean row. ``typed`` gives
    a field's typed value."""
    return F.coalesce(*required_rules(contract, typed), *range_rules(contract, typed), F.lit(None).cast("string"))


def tag_rejects(bronze: DataFrame, contract: FeedContract) -> DataFrame:
    return bronze.withColumn(REASON, reject_reason(contract))


def split_valid(
    bronze: DataFrame, contract: FeedContract, carry: tuple[str, ...] = ("snapshot_date",)
) -> tuple[DataFrame, DataFrame]:
    """Send each row to exactly one side.

    Returns ``(clean, rejects)``: clean rows typed to the contract plus
    ``carry``; rejects with every input column unchanged plus
    ``reject_reason`` (placed before ``snapshot_date`` when present, the
    quarantine layout).
    """
    # Behind a Generate node each field is cast once, for the rules and the result alike.
    fields = F.struct(*[typed_column(contract, n).alias(n) for n in contract.names])
    typed = bronze.select(*carry, F.inline(F.array(fields)))
    clean = typed.where(reject_reason(contract, _already_typed).isNull()).select(*contract.names, *carry)
    tagged = tag_rejects(bronze, contract)
    cols = [c for c in bronze.columns if c != "snapshot_date"] + [REASON]
    if "snapshot_date" in bronze.columns:
        cols.append("snapshot_date")
    rejects = tagged.where(F.col(REASON).isNotNull()).select(*cols)
    return clean, rejects
