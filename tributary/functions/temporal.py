"""Time columns: event dates, effective times and ingestion stamps.

Every expression assumes the session time zone is UTC (see
``tributary.session.use_utc``), so a timestamp without an offset is UTC and a
timestamp with one is converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.casts import to_timestamp

# A calendar date written YYYY-MM-DD with zero padding.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO-8601 date, optionally with a time (T or space, optional seconds and
# fraction) and an offset (Z or +hh:mm / -hh:mm) after the time.
_ISO_STAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


def event_date(event_time: Column) -> Column:
    """UTC calendar date of an event time."""
    return F.to_date(event_time)


def effective_at(updated_at: Column, created_at: Column) -> Column:
    """When a row's state took effect: its last change, else its creation."""
    return F.coalesce(updated_at, created_at)


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else null."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_iso_stamp(text: Column) -> Column:
    """An ISO-8601 stamp as a UTC timestamp, else null."""
    return F.when(text.rlike(_ISO_STAMP), to_timestamp(text))


def resolve_ingested_at(raw: Column, snapshot: Column) -> Column:
    """The Bronze ingestion stamp: the given ISO stamp, or the snapshot's UTC
    midnight when none was given. Invalid text resolves to null."""
    return F.when(raw.isNull(), snapshot.cast("timestamp")).otherwise(parse_iso_stamp(raw))


def midnight(snapshot: Column) -> Column:
    return snapshot.cast("timestamp")
