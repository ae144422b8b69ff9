"""Write a typed table back out as JSON-lines drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.contract import FeedContract


def json_line(contract: FeedContract) -> F.Column:
    """One compact JSON object per row: every contract field as a JSON
    string in contract order, null fields left out. Timestamps print as UTC
    ``YYYY-MM-DD hh:mm:ss`` with a fraction only when it is not zero."""
    return F.to_json(
        F.struct(*[F.col(n).cast("string").alias(n) for n in contract.names]),
        {"ignoreNullFields": "true"},
    )


def export_json_drop(
    df: DataFrame, contract: FeedContract, path: str, date_column: str = "snapshot_date"
) -> None:
    """Write ``df`` as JSON-lines text under ``<path>/drop_date=<date>/``, one
    folder per date, replacing only the dates present."""
    (
        df.select(F.col(date_column).cast("date").alias("drop_date"), json_line(contract).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("drop_date")
        .text(path)
    )
