"""Scanning raw drops: JSON lines to all-string contract columns.

A drop arrives as JSON-lines files. The scan keeps the whole line stream on
the JVM: ``from_json`` with an all-string schema parses each line, so

* a JSON string gives its decoded text, a number or boolean its literal text,
  and an object or array its compact JSON text;
* a missing key or JSON null gives null, and unknown keys are ignored;
* a line that is not exactly one JSON object keeps its text in
  ``_corrupt_record`` and all contract fields null;
* a blank line is not a row at all.

The scan works the same on a table of delivered lines (``file_name``,
``line_no``, ``drop_date``, ``line``) and on JSON files in dated folders, so
tests and production share one parser.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.contract import CORRUPT_COLUMN, FeedContract

_BLANK = r"^\s*$"
# A second element behind the line tells whether the parser reached the line's end.
_END = "__end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A number that Spark's parser would write in another way: 1.10, 2e3, 1e400 or -0.
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_REWRITTEN = r'"\s*:\s*(?:-?[0-9]+[.eE]|-0)'
# Everything up to the next number outside a string; each match starts where the last one ended.
_UP_TO_NUMBER = rf'\G((?:"(?:[^"\\]|\\.)*+"|[^"0-9-])*+)({_NUMBER})'


def is_blank(line: Column) -> Column:
    return line.rlike(_BLANK)


def _parse(line: Column, names: Iterable[str] = ()) -> Column:
    """The line as the first of two array elements. The array has exactly two
    only if the line is one JSON value, with nothing before or after it."""
    fields = [T.StructField(n, T.StringType()) for n in (*names, _END)]
    text = F.concat(F.lit("["), line, F.lit(f',{{"{_END}":"1"}}]'))
    return F.from_json(text, T.ArrayType(T.StructType(fields)), _STRICT)


def _is_object(parsed: Column) -> Column:
    ends = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))[_END] == "1")
    return F.coalesce(ends, F.lit(False))


def is_json_object(line: Column) -> Column:
    """True when the line is exactly one valid JSON object."""
    return F.exists(F.array(_parse(line)), _is_object)


def _as_written(value: Column, quoted: Column) -> Column:
    """The field's text. ``quoted`` is the same field read with the line's
    numbers in quotes, which keeps them as written; null for most lines. Objects
    and arrays keep the text that has their numbers without quotes."""
    return F.when(quoted.isNull() | value.rlike(r"^[{\[]"), value).otherwise(quoted)


def parse_lines(
    lines: DataFrame,
    contract: FeedContract,
    keep: Iterable[str] = ("file_name", "line_no", "drop_date"),
    line_column: str = "line",
) -> DataFrame:
    """Scan delivered lines into the contract's raw string fields.

    Returns ``keep`` columns, then one string column per contract field, then
    ``_corrupt_record``. Blank lines are dropped; nothing else is.
    """
    line = F.col(line_column)
    # ``inline`` of a one-element array turns its fields into columns through a
    # Generate node. Expressions above it, such as rules and casts, cannot be
    # merged with those below, so each line is parsed and checked and each field
    # finished once, however often it is used.
    once = lambda *columns: F.inline(F.array(F.struct(*columns)))
    quoted = F.when(line.rlike(_REWRITTEN), _parse(F.regexp_replace(line, _UP_TO_NUMBER, '$1"$2"'), contract.names))
    parsed = lines.where(~is_blank(line)).select(
        *keep, line.alias("__line"), once(_parse(line, contract.names).alias("__parsed"), quoted.alias("__quoted"))
    )
    first = F.when(_is_object(F.col("__parsed")), F.struct(F.get("__parsed", F.lit(0)).alias("value"), F.get("__quoted", F.lit(0)).alias("quoted")))
    checked = parsed.select(*keep, "__line", once(first.alias("__row")))
    fields = [_as_written(F.col("__row.value")[n], F.col("__row.quoted")[n]).alias(n) for n in contract.names]
    return checked.select(*keep, once(*fields, F.when(F.col("__row").isNull(), F.col("__line")).alias(CORRUPT_COLUMN)))


def stamp_provenance(
    scanned: DataFrame,
    contract: FeedContract,
    ingested_at: Column,
    source_file: Column,
    snapshot_date: Column,
) -> DataFrame:
    """Append ``ingested_at``, ``source_file`` and ``snapshot_date``, in that
    order, after the raw fields and ``_corrupt_record``. The stamp columns
    are expressions so they may differ per snapshot."""
    return scanned.select(
        *contract.names,
        CORRUPT_COLUMN,
        ingested_at.cast("timestamp").alias("ingested_at"),
        source_file.cast("string").alias("source_file"),
        snapshot_date.cast("date").alias("snapshot_date"),
    )


def read_drop_files(
    spark: SparkSession, root: str, snapshots: Iterable[date | str]
) -> DataFrame:
    """Read JSON-lines drop files from ``<root>/<YYYY-MM-DD>/`` folders (or
    ``<root>/drop_date=<YYYY-MM-DD>/``, as the exporter writes them) as a
    lines frame (``file_name``, ``drop_date``, ``line``). ``file_name`` is the
    file's URI."""
    from tributary.sinks.fs import Fs

    fs = Fs(spark)
    frames = []
    for snap in snapshots:
        d = str(snap)
        folder = f"{root.rstrip('/')}/{d}"
        if not fs.exists(folder):
            folder = f"{root.rstrip('/')}/drop_date={d}"
        frames.append(
            spark.read.text(folder)
            .select(
                F.col("_metadata.file_path").alias("file_name"),
                F.lit(d).cast("date").alias("drop_date"),
                F.col("value").alias("line"),
            )
        )
    if not frames:
        raise ValueError("no snapshot given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
