"""Quality rules: a table of thresholds compiled into one projection.

All measures are built-in column expressions over the words and lines of a
text; the rules compare them with the thresholds in the same projection.
Nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.llm.words import SPACES, WORD_PATTERN, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "with", "in", "is", "a",
    "der", "die", "das", "und", "den", "von", "zu", "ein", "mit", "sich",
    "le", "la", "les", "de", "des", "et", "que", "un", "une", "en",
    "el", "los", "las", "y", "del", "se", "no", "es", "por", "con",
)


@dataclass(frozen=True)
class Rule:
    """A measure that must lie between ``low`` and ``high``, both included."""

    measure: str
    low: float | None = None
    high: float | None = None


# Widely used limits for web text: average word length, symbols per word,
# stop words, and lines that are bullets, cut off with dots, or repeated.
RULES = (
    Rule("mean_word_chars", 2.0, 12.0),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_words", low=2),
    Rule("bullet_line_ratio", high=0.9),
    Rule("dotted_line_ratio", high=0.3),
    Rule("dup_line_ratio", high=0.5),
)


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression that is true when every rule holds."""
    checks = [F.lit(True)]
    for rule in rules:
        if rule.low is not None:
            checks.append(F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            checks.append(F.col(rule.measure) <= rule.high)
    return reduce(and_, checks)


def _pairs(hashes: Column, distance: int) -> Column:
    """Hash of each element with the one ``distance`` later, where there is one."""
    size = F.size(hashes)
    return F.zip_with(F.slice(hashes, F.lit(1), F.greatest(size - distance, F.lit(0))),
                      F.slice(hashes, F.lit(distance + 1), F.greatest(size - distance, F.lit(0))),
                      lambda a, b: F.xxhash64(a, b))


def _sorted_repeats(windows: Column) -> Column:
    """(hash, position) of each window in hash order; null if no hash repeats."""
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.array_sort(pairs))


def _repeat_starts(ordered: Column) -> Column:
    """Sorted positions of the windows that stand next to one with an equal hash."""
    size = F.size(ordered)
    equal = F.zip_with(F.slice(ordered, F.lit(1), size - 1), F.slice(ordered, F.lit(2), size - 1),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.when(ordered.isNotNull(), F.array_sort(F.array_distinct(F.flatten(F.array_compact(equal)))))


def _covered_words(starts: Column) -> Column:
    """Words under windows at the given starts: 8 each, less what overlaps."""
    steps = F.zip_with(F.slice(starts, F.lit(2), F.size(starts) - 1), starts,
                       lambda late, early: F.when(
                           late.isNotNull(), F.least(late - early, F.lit(WINDOW))))
    covered = F.aggregate(F.array_compact(steps), F.lit(WINDOW), lambda total, step: total + step)
    return F.when(starts.isNotNull(), covered).otherwise(0).cast("long")


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
                   max_repeat_percent: int = 30) -> DataFrame:
    """Measure every text and decide whether it is kept.

    Returns doc_id; the numbers of words, of characters in words, of symbol
    characters, of lines equal to an earlier line, and of words in repeated
    8-word windows; the measures named by the rules; ``base_failed`` for texts
    with under ``min_words`` words or over ``max_repeat_percent`` percent of
    repeated words; and ``kept``.  Null and blank texts count nothing and
    fail.  Rows are independent, so repeated rows give repeated results.
    """
    def lines_like(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    text, stop = F.col("text"), F.array(*[F.lit(word) for word in STOP_WORDS])
    n_words, n_lines = F.col("n_words"), F.greatest(F.size("lines"), F.lit(1))
    # Each array leaves the row as soon as its measures are taken, and each
    # doubling of the windows is a projection, as it names its input several times.
    measured = (
        docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"),
                    split_words(text).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"),
                F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
                (F.length("text") - F.length(F.translate("text", SYMBOLS, "")))
                .cast("long").alias("n_symbols"),
                F.size(F.array_intersect("words", stop)).alias("stop_words"),
                F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
                F.transform("words", lambda word: F.xxhash64(word)).alias("windows"))
        .withColumns({"n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                      "bullet_line_ratio": lines_like(r"^[\x20\x09-\x0D]*[-*•]") / n_lines,
                      "dotted_line_ratio": lines_like(r"(\.\.\.|…)[\x20\x09-\x0D]*$") / n_lines,
                      "n_lines": n_lines})
        .drop("lines")
        .withColumn("windows", _pairs(F.col("windows"), 1))
        .withColumn("windows", _pairs(F.col("windows"), 2))
        .withColumn("windows", _pairs(F.col("windows"), 4))
        .withColumn("windows", _sorted_repeats(F.col("windows")))
        .withColumn("windows", _repeat_starts(F.col("windows")))
        .withColumn("n_repeat_words", _covered_words(F.col("windows")))
        .drop("windows")
        .withColumns({"mean_word_chars": F.col("word_chars") / F.greatest(n_words, F.lit(1)),
                      "symbol_ratio": F.col("n_symbols") / F.greatest(n_words, F.lit(1)),
                      "dup_line_ratio": F.col("n_dup_lines") / F.col("n_lines")}))
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules)))
