"""Declarative feed contracts.

A contract names a feed's typed fields, which of them are required, any
extra value rules, the business key and the deterministic order used to pick
one row per key. Every operator in the package takes a contract instead of
hard-coding a table, so the event feed (``plays``) and the dimension feed
(``users``) share one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class Field:
    """One typed contract column.

    ``required`` fields reject a row when they are missing or cannot be cast
    (for strings: only when missing, an empty string passes).
    """

    name: str
    dtype: str
    required: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.dtype]


@dataclass(frozen=True)
class RangeRule:
    """An integer field with its own reject messages.

    A value that is null or not an integer gives ``unparseable <field>``; a
    value below ``minimum`` gives ``<field> out of range``.
    """

    field: str
    minimum: int


@dataclass(frozen=True)
class SortKey:
    """One key of a winner order. ``column`` is a contract column or the
    special name ``"__effective_at"`` (updated_at, else created_at)."""

    column: str
    descending: bool = False


@dataclass(frozen=True)
class FeedContract:
    name: str
    fields: tuple[Field, ...]
    key: str
    range_rules: tuple[RangeRule, ...] = ()
    winner_order: tuple[SortKey, ...] = ()
    event_time: str | None = None
    tracked: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def raw_schema(self, corrupt_column: str | None = None) -> T.StructType:
        """Every contract column as a nullable string, as read from a drop."""
        cols = [T.StructField(n, T.StringType(), True) for n in self.names]
        if corrupt_column:
            cols.append(T.StructField(corrupt_column, T.StringType(), True))
        return T.StructType(cols)

    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])


# The play event feed: each drop holds the day's newly recorded events.
PLAYS = FeedContract(
    name="plays",
    fields=(
        Field("play_id", "bigint"),
        Field("user_id", "bigint"),
        Field("content_id", "int"),
        Field("device_id", "int"),
        Field("played_at", "timestamp"),
        Field("created_at", "timestamp"),
        Field("updated_at", "timestamp", required=False),
        Field("ms_played", "int", required=False),
    ),
    key="play_id",
    range_rules=(RangeRule("ms_played", 0),),
    # Latest record first, then longest play, then the smallest of the rest;
    # updated_at last (null first) so the order is total over all columns.
    winner_order=(
        SortKey("created_at", descending=True),
        SortKey("ms_played", descending=True),
        SortKey("played_at"),
        SortKey("content_id"),
        SortKey("device_id"),
        SortKey("user_id"),
        SortKey("updated_at"),
    ),
    event_time="played_at",
)

# The user dimension: each drop is a full extract of the user table.
USERS = FeedContract(
    name="users",
    fields=(
        Field("user_id", "bigint"),
        Field("email", "string"),
        Field("country", "string"),
        Field("plan_tier", "string"),
        Field("created_at", "timestamp"),
        Field("updated_at", "timestamp", required=False),
    ),
    key="user_id",
    winner_order=(
        SortKey("__effective_at", descending=True),
        SortKey("email"),
        SortKey("country"),
        SortKey("plan_tier"),
        SortKey("created_at"),
        SortKey("updated_at"),
    ),
    tracked=("email", "country", "plan_tier"),
)

CONTRACTS = {"plays": PLAYS, "users": USERS}

# Columns of a stored type-2 dimension version.
VERSION_COLUMNS = (
    "user_id",
    "email",
    "country",
    "plan_tier",
    "created_at",
    "valid_from",
    "valid_to",
    "is_current",
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"
PROVENANCE_COLUMNS = ("ingested_at", "source_file", "snapshot_date")
