"""Partition-replacing Parquet sink.

``overwrite_partitions`` replaces exactly the named target partitions:

* the dynamic overwrite mode is set on the writer, so it holds whatever the
  session's default is;
* a target that receives no rows is cleared by overwriting its own folder
  with an empty frame, which leaves a readable, schema-bearing file; so an
  emptied snapshot stays distinguishable from one never written.

Which targets got rows is learnt from the file listing (new part files carry
the write's unique name), not from another pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tributary.sinks.fs import Fs


def partition_dir(path: str, column: str, value: date | str) -> str:
    return f"{path.rstrip('/')}/{column}={value}"


def overwrite_partitions(
    df: DataFrame,
    path: str,
    targets: Iterable[date | str],
    partition_by: str = "snapshot_date",
) -> None:
    """Write ``df`` partitioned by ``partition_by`` so that each target
    partition holds exactly ``df``'s rows for it, and other partitions are
    untouched. Rows outside the targets are an error in the caller's plan and
    are written too (dynamic overwrite replaces their partitions)."""
    spark = df.sparkSession
    fs = Fs(spark)
    targets = sorted({str(t) for t in targets})
    before = {t: fs.list_names(partition_dir(path, partition_by, t)) for t in targets}
    (
        df.hint("rebalance", partition_by)  # few files for each partition, and large partitions split
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    empty = df.drop(partition_by).limit(0)
    for t in targets:
        d = partition_dir(path, partition_by, t)
        after = fs.list_names(d)
        untouched = (not after) or (before[t] and after == before[t])
        if untouched:
            empty.write.mode("overwrite").parquet(d)


def landed_partitions(spark, path: str, partition_by: str = "snapshot_date") -> set[str]:
    """Partition values that have a folder under ``path``."""
    prefix = f"{partition_by}="
    return {
        n[len(prefix):]
        for n in Fs(spark).list_names(path)
        if n.startswith(prefix)
    }
