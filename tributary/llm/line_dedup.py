"""Lines that many documents repeat, kept in one of them.

Every line is normalised and named by its hashes; the documents that hold each
hash are counted; where there are too many, the line leaves all but one of them
and the text is put together again from what remains, in its order.

Only hashes and positions are shuffled for counting. A document's text travels
once, to the positions that it loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import Scratch, ascii_lower

WHITE_SPACE = " \t\n\x0b\f\r"


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id``, ``h`` (the text's hash), ``pos`` and the two hashes ``a`` and
    ``b`` of every normalised line that is long enough to count."""
    lines = docs.select("id", F.xxhash64("text").alias("h"), F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("pos", "line"))
    line = F.btrim("line", F.lit(WHITE_SPACE))
    named = lines.withColumn("line", line).where(F.char_length("line") >= min_chars)
    return named.select("id", "h", "pos", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))


def _repeated(lines: DataFrame, min_docs: int) -> DataFrame:
    """The lines that at least ``min_docs`` documents hold: how often they occur
    and ``keeper``, the largest id. A document's own repeats are added up
    first, so that a line which every document holds is counted by all tasks."""
    by_doc = lines.groupBy("a", "b", "id").agg(F.count(F.lit(1)).alias("n"))
    held = by_doc.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"), F.max("id").alias("keeper"))
    return held.where(F.col("docs") >= min_docs).select("a", "b", "n", "keeper")


def _lost_positions(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """``lost``: for each document that loses lines, their positions in order.

    A line holding more than half a task's share of all repeated ones is dealt
    over as many tasks as it needs."""
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = repeated.agg(F.sum("n")).first()[0] or 1
    parts = F.ceil(F.col("n") * 2 * tasks / total)
    # Fewer than 2 * tasks lines can hold that share, so these few are sent to every executor.
    hot = F.broadcast(repeated.select("a", "b", parts.alias("parts")).where("parts > 1"))
    dealt = lines.join(hot, ["a", "b"], "left").withColumn("part", F.pmod(F.xxhash64("id", "h", "pos"), F.coalesce("parts", F.lit(1))))
    wanted = repeated.select("a", "b", "keeper", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    lost = dealt.join(wanted, ["a", "b", "part"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("id", "h").agg(F.sort_array(F.collect_set("pos")).alias("lost"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """One row per row of ``docs``: its key, its text without the lines that
    repeat elsewhere, ``n_lines`` before and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z in lower
    case. Those of at least ``min_chars`` characters that occur in at least
    ``min_docs`` documents stay only in the one with the largest key. A null or
    empty text is one empty line. Rows that share a key count as one document;
    so do all rows without a key, which sorts below all others.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    named = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    lines = _long_lines(named, min_chars)
    repeated = scratch.keep(_repeated(lines, min_docs))
    lost = _lost_positions(lines, repeated).select(F.col("id").alias("other"), F.col("h").alias("g"), "lost")
    same = F.col("id").eqNullSafe(F.col("other")) & (F.xxhash64("text") == F.col("g"))
    # ``inline`` splits each text once; a plain column would be split again for every piece below.
    split = named.join(lost, same, "left").select("id", "text", "lost", F.inline(F.array(F.struct(F.split("text", "\n").alias("lines")))))
    # What stays are the stretches between the lost lines: after one and before the next.
    ends = F.concat(F.array(F.lit(-1)), "lost", F.array(F.size("lines")))
    stretches = F.transform(
        F.arrays_zip(F.slice(ends, 1, F.size("lost") + 1).alias("after"), F.slice(ends, 2, F.size("lost") + 1).alias("before")),
        lambda s: F.slice("lines", s["after"] + 2, s["before"] - s["after"] - 1),
    )
    kept = F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    return split.select(
        F.col("id").alias(key), kept.alias(text), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )
