"""Values that the contract's casts refuse although only their form is unusual."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.casts import cast_as

_DECIMAL = r"^[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]{1,4}))?$"
_MONTH_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def whole_number(text: Column) -> Column:
    """``123.0`` as 123 and ``183.4e3`` as 183400; null unless the value is whole.

    The digits decide whether it is, because a cast would round first."""
    part = lambda i: F.regexp_extract(text, _DECIMAL, i)
    digits = F.concat(part(1), part(2))
    exponent = F.coalesce(part(3).try_cast("int"), F.lit(0))
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    whole = (exponent - F.length(part(2)) + zeros >= 0) | (zeros == F.length(digits))
    return F.when(text.rlike(_DECIMAL) & whole, text.try_cast("decimal(38,18)").try_cast("decimal(20,0)"))


def month_first(text: Column) -> Column:
    """``MM/DD/YYYY hh:mm`` in the session's zone."""
    return F.when(text.rlike(_MONTH_FIRST), F.try_to_timestamp(text, F.lit("MM/dd/yyyy HH:mm")))


def usual_form(raw: Column, dtype: str) -> Column:
    """``raw`` as it is when the cast to ``dtype`` takes it or nothing can be
    recovered; otherwise the recovered value in the form that the cast takes."""
    text = F.regexp_replace(raw, r"^\s+|\s+$", "")
    if dtype in ("int", "bigint"):
        found = whole_number(text).cast("string")
    elif dtype == "timestamp":
        found = F.date_format(month_first(text), "yyyy-MM-dd HH:mm:ss")
    else:
        return raw
    return F.when(cast_as(raw, dtype).isNull(), F.coalesce(found, raw)).otherwise(raw)
