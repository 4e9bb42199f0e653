"""Quality rules: a table of thresholds compiled into one Spark projection.

``METRICS`` names what can be measured on a text, ``DEFAULT_RULES`` bounds some
of it.  ``judged`` adds the measures and the verdict to every document in plain
column expressions: no user function runs, no row is shuffled, and each
document is judged on its whole text.

Defined results: a null, empty or blank text has zero words and fails the base
rules.  Ratios over zero words or lines are null, and a null measure breaks no
rule.  Repeated rows are judged alike, an empty table gives an empty table, and
extra columns, whatever their names, pass through ``keep_good`` untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.words import HAS_WORD, evaluated_here, word_array
from sparkwise.sources.tables import read_table

SYMBOL_RUN = r"[#*$%&|<>]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as be by at are this from or an a "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine ich "
    "de la le et les des en un du une que est pour qui dans par sur pas au avec "
    "el los se del las por con para una su al lo es y"
).split()
STOP_FORMS = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})

# Low bits of a packed window: its position in the text.
POSITION_BITS = 26

BASE_MIN_WORDS = 50
BASE_MAX_REPEAT_PERCENT = 50


class Rule(NamedTuple):
    """Keep texts whose ``metric`` is between ``low`` and ``high``; None sets no bound."""

    metric: str
    low: float | None
    high: float | None


def _ratio(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole))


def metrics() -> dict[str, Column]:
    """The measures a rule may bound, as expressions over the counts of ``with_counts``."""
    return {
        "n_words": F.col("n_words"),
        "mean_word_length": _ratio("word_chars", "n_words"),
        "symbols_per_word": _ratio("n_symbols", "n_words"),
        "stop_word_ratio": _ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": _ratio("n_dup_lines", "n_lines"),
        "repeated_word_ratio": _ratio("n_repeat_words", "n_words"),
    }


DEFAULT_RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_ratio", 0.06, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def _beside_equal(sorted_array: str, equal: Callable[[Column, Column], Column]) -> Column:
    """The elements of a sorted array column that equal a neighbour."""

    def check(x: Column, k: Column) -> Column:
        before, after = F.get(sorted_array, k - 1), F.get(sorted_array, k + 1)
        return F.coalesce(equal(x, before), F.lit(False)) | F.coalesce(equal(x, after), F.lit(False))

    return F.filter(sorted_array, check)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count words, symbols and lines of each text; the input row is kept in ``doc``."""
    value = F.coalesce(F.col(text), F.lit(""))
    # Each step is used more than once by the next, so Spark computes it once a row.
    split = docs.select(
        F.struct("*").alias("doc"),
        value.alias("text"),
        word_array(F.col(text)).alias("words"),
        F.filter(F.split(value, "\n"), lambda s: s.rlike(HAS_WORD)).alias("lines"),
    )
    n = F.size("words")
    hashes = F.transform(
        F.slice("words", 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
    )
    # Windows that may repeat: a long holds the upper bits of a hash and the position, and sorts
    # fast.  The few that share those bits are sorted again by whole hash; their words confirm.
    packed = F.sort_array(
        F.transform(
            "hashes",
            lambda h, i: h.bitwiseAND(F.lit(-1 << POSITION_BITS)).bitwiseOR(i.cast("long")),
        )
    )
    suspects = _beside_equal(
        "packed", lambda a, b: F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
    )

    def window(p: Column) -> Column:
        i = p.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
        return F.struct(F.get("hashes", i).alias("h"), i.alias("i"))

    repeated = _beside_equal(
        "windows",
        lambda a, b: (a["h"] == b["h"])
        & (F.slice("words", a["i"] + 1, 3) == F.slice("words", b["i"] + 1, 3)),
    )
    repeats = (
        split.withColumn("hashes", hashes)
        .withColumn("packed", packed)
        .withColumn("suspects", suspects)
        .withColumn("windows", F.sort_array(F.transform("suspects", window)))
        .withColumn("starts", F.transform(repeated, lambda x: x["i"]))
    )
    covered = F.array_union(
        F.array_union("starts", F.transform("starts", lambda i: i + 1)),
        F.transform("starts", lambda i: i + 2),
    )
    return repeats.select(
        "doc",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOL_RUN, "")))
        .cast("long")
        .alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_FORMS))).cast("long").alias("n_stop_words"),
    )


def broken_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row of counts breaks, as one array expression."""
    measures = metrics()
    checks = []
    for rule in rules:
        value = measures[rule.metric]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        checks.append(F.when(outside, F.lit(rule.metric)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def judged(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """Counts, ``base_failed``, ``broken`` (rule names) and ``kept`` for every row in ``doc``."""
    base = (F.col("n_words") < BASE_MIN_WORDS) | (
        100 * F.col("n_repeat_words") > BASE_MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        with_counts(docs, text)
        .withColumns({"base_failed": base, "broken": broken_rules(rules)})
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the threshold table."""
    verdicts = judged(docs, rules).select("doc", evaluated_here(F.col("kept")).alias("kept"))
    return verdicts.where("kept").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(read_table(spark, data_dir, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines",
        "n_stop_words",
        "broken",
    )
