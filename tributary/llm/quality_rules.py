"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the text, so the whole judgement
runs inside Spark without user functions and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import WORD, words

WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the be to of and that have with in is for are was as on it by this from or at "
    "der die das und in zu den ist mit von für auf ein eine nicht des im dem sich auch "
    "le la les de et des un une du en est que pour dans au qui sur pas plus par "
    "el los las y que del por con una para se no su al lo como más sus"
).split()


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``; a bound of None is open."""

    measure: str
    low: float | None
    high: float | None


#: Measures are ratios, so that long texts are judged as short ones are. One
#: stop word is granted to every text: a short one may have none by chance.
DEFAULT_RULES = (
    Rule("mean_word_chars", 2.0, 16.0),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.4),
    Rule("bar_word_ratio", None, 0.25),
)


def measure_text(text: Column) -> list[dict[str, Column]]:
    """The measures in layers; each layer may use columns of the ones before.

    Repeated windows are looked for by 64-bit hashes first; only texts in
    which two hashes meet compare the windows' words themselves.
    """
    w, n = F.col("_words"), F.col("n_words")
    window_hash = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))
    starts = F.sequence(F.lit(0), (n - WINDOW).cast("int"))
    written = lambda i: F.struct(F.concat_ws(" ", F.slice(w, i + 1, WINDOW)).alias("words"), i.alias("at"))
    order = F.col("_windows")
    same = lambda i, j: F.get(order, i)["words"] == F.get(order, j)["words"]
    repeated = F.filter(
        F.transform(
            order,
            lambda x, i: F.when(
                F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), x["at"]
            ),
        ),
        lambda at: at.isNotNull(),
    )
    at = F.col("_repeated")
    covered = F.aggregate(
        at,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, x: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), x - acc["last"])).alias("n"), x.alias("last")
        ),
        lambda acc: acc["n"],
    )
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: x.rlike(WORD))
    length = lambda c: F.coalesce(F.length(c), F.lit(0)).cast("long")
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(F.lit(0.0))
    return [
        {
            "_words": words(text),
            "_lines": lines,
            "word_chars": length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
            "n_symbols": length(text) - length(F.translate(text, "#*$%&|<>", "")),
        },
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_stops": F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))),
            "_bars": F.size(F.filter(w, lambda x: x == "|")),
        },
        {"_hashes": F.when(n >= WINDOW, F.transform(starts, window_hash)).otherwise(F.array().cast("array<bigint>"))},
        {
            "_windows": F.when(
                F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
                F.sort_array(F.transform(starts, written)),
            ).otherwise(F.array().cast("array<struct<words:string,at:int>>"))
        },
        {"_repeated": F.sort_array(repeated)},
        {
            "n_repeat_words": covered,
            "mean_word_chars": ratio(F.col("word_chars"), n),
            "symbols_per_word": ratio(F.col("n_symbols"), n),
            "stop_word_ratio": ratio(F.col("_stops") + 1, n),
            "dup_line_ratio": ratio(F.col("n_dup_lines"), F.col("n_lines")),
            "bar_word_ratio": ratio(F.col("_bars"), n),
        },
    ]


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """The names of the measures whose rule the row breaks, in table order."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        below = value < rule.low if rule.low is not None else F.lit(False)
        above = value > rule.high if rule.high is not None else F.lit(False)
        broken.append(F.when(below | above, F.lit(rule.measure)))
    return F.filter(F.array(*broken), lambda x: x.isNotNull())


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", rules=DEFAULT_RULES, lang: str | None = None) -> DataFrame:
    """One row per document: its key, every measure, and ``failed``, the rules
    it breaks. A null or empty text has no words, measures of zero, and breaks
    whatever rule asks for more. ``lang`` names a column of language codes:
    texts in a language without listed stop words have a null
    ``stop_word_ratio``, which breaks no rule."""
    listed = F.coalesce(F.col(lang).isin(*STOP_LANGUAGES), F.lit(True)) if lang else F.lit(True)
    out = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), listed.alias("_listed"))
    for layer in measure_text(F.col("_text")):
        out = out.withColumns(layer)
    out = out.withColumn("stop_word_ratio", F.when(F.col("_listed"), F.col("stop_word_ratio")))
    shown = [c for c in out.columns if not c.startswith("_")]
    return out.select(F.col("_key").alias(key), *shown, failed_rules(rules).alias("failed"))
