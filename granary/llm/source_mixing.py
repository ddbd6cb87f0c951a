"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source holds a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent up to its end,
divided by the source's target; sources that still owe words send their queue
again, up to ``max_repeats`` times. All queues are then merged by finish time
and cut where the mix holds its budget, which is as many words as the corpus.
At any point of the merged order every source has sent the same share of its
target, so a training run that stops early still sees the wanted mixture.

Running sums are built in two levels (sums of hash ranges, then inside each
range), so a source holding most of the corpus is spread over many tasks.

Defined cases: a null text has size 0; documents without a source form a
source of their own, ordered last; an empty table gives an empty result.
Repeated rows are separate documents. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.columns import unused_name
from granary.sources.files import input_path
from granary.sources.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
ROWS_PER_RANGE = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """``source, queue, source_size, target`` from rows of ``source, size``.

    Weights repeat over the sources in code-point order. Targets share the
    total size by weight, none above ``max_repeats`` times its source, so each
    is its cap or ``level * weight``. With sources in order of cap over weight,
    the level that the sources from each one on would share rises as long as
    capped sources are left out and falls afterwards: the highest is right.
    The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    queue = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("queue") % len(weights) + 1).cast("int"))
    capped = (
        per_source.withColumn("queue", queue)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    )
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "queue").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(fill), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fill), F.lit(0.0))
    )
    return (
        capped.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .withColumn("target", F.least(F.col("cap"), F.col("level") * F.col("weight")))
        .select("source", "queue", "source_size", "target")
    )


def _running_sum(rows: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Sum of ``value`` before each row, per ``keys[:-1]`` over ranges ``keys[-1]``."""
    before = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .drop("_sum")
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(ranges, keys)
        .withColumn(out, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_before")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = 3,
    seed: int = 17,
    row_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(documents, schedule)`` of the mix of ``docs`` (doc_id, text, source).

    ``documents`` has a row per input row: row_id, doc_id, size, source_size,
    target. ``schedule`` has a row per copy that the mix takes: row_id, copy,
    finish (virtual time), taken (words; the copy that meets its source's
    target is cut there) and position (words of the mix before it). ``row_id``
    names a column that numbers the rows, if ``docs`` has one.
    """
    sizes = materialize(
        docs.select(
            (F.col(row_id) if row_id else F.monotonically_increasing_id()).alias("row_id"),
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = materialize(source_targets(sizes, weights, max_repeats), "mix-targets")
    bits = max(0, (sizes.count() // ROWS_PER_RANGE).bit_length())
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    t = targets.withColumnRenamed("source", "_source")
    placed = (
        sizes.join(t, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source", "source")
        .withColumn("draw", shuffled)
        .withColumn("part", F.shiftright("draw", 63 - bits) if bits else F.lit(0).cast("long"))
    )
    queued = _running_sum(placed, ["queue", "part"], ["draw", "doc_id", "row_id"], "size", "sent")
    copies = (
        queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("sent", F.col("sent") + F.col("copy") * F.col("source_size"))
        .withColumn("taken", F.least(F.col("size"), F.round(F.col("target")).cast("long") - F.col("sent")))
        .where("taken > 0")
        .withColumn("finish", (F.col("sent") + F.col("taken")) / F.round("target"))
        .withColumn("span", F.floor(F.col("finish") * F.lit(1 << bits)))
    )
    merged = _running_sum(copies, ["span"], ["finish", "queue", "row_id", "copy"], "taken", "position")
    budget = targets.agg(F.sum("source_size")).scalar()
    schedule = merged.withColumn("taken", F.least("taken", budget - F.col("position"))).where("taken > 0")
    return (
        placed.select("row_id", "doc_id", "size", "source_size", "target"),
        schedule.select("row_id", "copy", "finish", "taken", "position"),
    )


def words_taken_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of all sources takes."""
    documents, schedule = mix_sources(spark.read.parquet(input_path(tables_dir, "documents")))
    taken = schedule.groupBy("row_id").agg(F.sum("taken").alias("taken"), F.count(F.lit(1)).alias("copies"))
    return documents.join(taken, "row_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` with a row per copy taken, cut where the mix
    cuts it. Other columns are kept; ``n_chars`` follows the text."""
    row, size, taken = (unused_name(docs, name) for name in ("row", "size", "taken"))
    # Stored, so that numbers and texts stay together if a task runs again.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "mix-documents")
    _, schedule = mix_sources(numbered, row_id=row)
    # Split off the rest of a text after the words taken; leading space makes an empty first part.
    leading = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    rest = F.element_at(F.split("text", r"[\x20\x09-\x0D]+", (F.col(taken) + leading + 1).cast("int")), -1)
    first_words = F.substring("text", F.lit(1), F.length("text") - F.length(rest))
    return (
        numbered.withColumn(size, F.regexp_count("text", F.lit(WORD)).cast("long"))
        .join(schedule.select(F.col("row_id").alias(row), F.col("taken").alias(taken)), row)
        .withColumn("text", F.when(F.col(taken) >= F.col(size), F.col("text")).otherwise(first_words))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )
