"""Keep or reject documents by quality rules, cheapest useful rule first.

Every rule is a Boolean expression over a document and its base measures. On a
sample, each rule is timed and its share of rejected documents counted; the
rules then run in order of documents rejected per second, and the first that
rejects a document ends its evaluation. The order changes the cost of a run,
never its verdicts.

Everything is built-in Spark expressions; nothing is shuffled.

Defined cases: a null or empty text has no words and fails the base check.
Measures cover the whole text, however long.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.sources.files import input_path
from granary.sources.session import materialize

SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SAMPLE_ROWS = 1_000
VARIETY_WORDS = 10_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_lines(text: Column) -> Column:
    filled = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SEPARATORS, "") != "")
    return let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_window_words(words: Column, window: int = 8) -> Column:
    """Words that lie in a run of ``window`` words found twice in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def same(x: Column, k: Column, all_rows: Column) -> Column:
            return F.coalesce(x["h"] == F.get(all_rows, k - 1)["h"], F.lit(False)) | F.coalesce(
                x["h"] == F.get(all_rows, k + 1)["h"], F.lit(False)
            )

        starts = let(ordered, lambda s: F.filter(s, lambda x, k: same(x, k, s)))
        starts = F.sort_array(F.transform(starts, lambda x: x["i"]))
        spans = let(
            starts,
            lambda s: F.transform(s, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - p, F.lit(window)))),
        )
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.size(hashes) - (window - 1))
        return F.transform(starts, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, window)))

    counted = let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)),
    )
    return F.when(F.size(words) < window, 0).otherwise(counted).cast("long")


def _different_words(text: Column) -> Column:
    """Different words in each VARIETY_WORDS words, added up. Over a whole text
    their share would fall with its length."""

    def in_parts(words: Column) -> Column:
        parts = F.sequence(F.lit(1), F.size(words), F.lit(VARIETY_WORDS))
        return F.aggregate(parts, F.lit(0), lambda n, k: n + F.size(F.array_distinct(F.slice(words, k, VARIETY_WORDS))))

    words = F.split(text, r"[\x20\x09-\x0D]+")
    return F.when(F.col("n_words") <= VARIETY_WORDS, F.size(F.array_distinct(words))).otherwise(let(words, in_parts))


def with_base_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol and repetition counts of each whole text."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return (
        docs.withColumn("_words", words)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(text, SEPARATORS, "")).cast("long"),
                "n_symbols": _count_of(text, SYMBOLS),
                "n_dup_lines": _repeated_lines(text),
                "n_repeat_words": repeated_window_words(F.col("_words")),
            }
        )
        .drop("_words")
    )


def rejection_rules() -> dict[str, Column]:
    """What marks a text as junk; each rule is true where it rejects."""
    words, text = F.col("n_words"), F.col("text")
    lines = F.size(F.split(text, "\n"))
    return {
        "symbols for words": 5 * F.col("n_symbols") > words,
        "words too short or long": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
        "repeated lines": 10 * F.col("n_dup_lines") > 3 * lines,
        "exclamations": 4 * _count_of(text, "!") > words,
        "capitals": 2 * _count_of(text, CAPITALS) > F.col("word_chars"),
        "lines cut short": 10 * F.regexp_count(text, F.lit(r"(?m)(?:\.\.\.|…)$")) > 3 * F.greatest(lines, F.lit(4)),
        "few different words": 20 * _different_words(text) < words,
    }


def order_rules(measured: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by documents rejected per second on ``measured``, a small
    stored sample. A rule's time is the better of two runs."""
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = [], 0
        for _ in range(2):
            began = time.perf_counter()
            rejected = measured.agg(F.count_if(rule)).first()[0]
            seconds.append(time.perf_counter() - began)
        gain[name] = rejected / min(seconds)
    return sorted(rules, key=lambda name: -gain[name])


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with base measures, ``base_failed`` and ``kept``.

    The base check fails texts under 20 words and texts of which more than 30%
    lie in repeated runs of 8 words. Rules are ordered on about SAMPLE_ROWS
    documents; all documents are judged by all rules.
    """
    rules = rules or rejection_rules()
    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=5)
    order = order_rules(materialize(with_base_measures(sample), "quality-sample"), rules)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(rules[name], False)
    return with_base_measures(docs).withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(input_path(tables_dir, "documents")).select("doc_id", "text")
    return judge_quality(docs).drop("text")
