"""Lenient casts from raw drop text to contract types.

All casts are null-on-failure (``try_cast``) so a bad value never fails a
job. Two rules are tightened beyond Spark's own cast:

* an integer must be an optional sign and decimal digits after trimming
  white space (Spark already rejects ``1.0``, ``1e3`` and overflow);
* a timestamp must be a date of four-digit year, optionally with a time of
  hours and minutes at least. Spark also accepts other years, an hour alone,
  and a bare time of day, which it stamps with today's date, so that a re-run
  would differ from the first run; such text is treated as invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TIME = (
    r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}"
    r"([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{0,6})?)?\s*([A-Za-z+-][A-Za-z0-9_/:+-]*)?)?)?)?$"
)


def to_long(c: Column) -> Column:
    return c.try_cast("bigint")


def to_int(c: Column) -> Column:
    return c.try_cast("int")


def to_timestamp(c: Column) -> Column:
    """Lenient SQL date-time text to a UTC timestamp (session zone must be UTC)."""
    text = F.trim(c)
    return F.when(text.rlike(_DATE_TIME), text.try_cast("timestamp"))


def cast_as(c: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return to_long(c)
    if dtype == "int":
        return to_int(c)
    if dtype == "timestamp":
        return to_timestamp(c)
    if dtype == "string":
        return c.cast("string")
    raise ValueError(f"unsupported contract type {dtype!r}")
