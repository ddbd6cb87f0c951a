"""Reconciliation of a source table with its target after a load.

Each check compares the two sides inside Spark and returns a DataFrame with a
``passed`` flag, so a load can be gated on it without collecting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum_parts, same_sum, sum_of_parts


def reconcile_count(source: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Non-null counts of ``col`` on both sides: one row.

    Both sides feed one aggregation (a union tagged by side), so the counts
    meet without a join.
    """
    tagged = source.select(F.col(col).isNotNull().alias("_hit"), F.lit(True).alias("_src")).unionByName(
        target.select(F.col(col).isNotNull().alias("_hit"), F.lit(False).alias("_src"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_src") & F.col("_hit")).cast("bigint").alias("source_count"),
        F.count_if(~F.col("_src") & F.col("_hit")).cast("bigint").alias("target_count"),
    )
    return counts.withColumn("passed", F.col("source_count") == F.col("target_count"))


def reconcile_groups(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row counts per key value on both sides, a missing side counting 0.

    Null is a group of its own; the two sides meet on a null-safe full outer
    join of their (small) grouped counts. Sorted by the key, nulls first.
    """
    keys = list(keys)
    s = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_count"))
    t = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("target_count"))
    cond = None
    for k in keys:
        c = s[k].eqNullSafe(t[k])
        cond = c if cond is None else cond & c
    joined = s.join(t, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(s[k], t[k]).alias(k) for k in keys],
        F.coalesce(F.col("source_count"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.col("target_count"), F.lit(0)).cast("bigint").alias("target_count"),
    ).withColumn("passed", F.col("source_count") == F.col("target_count"))
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sample_ids(source: DataFrame, id_col: str, n: int = 10, seed: int = 0) -> DataFrame:
    """The ``n`` ids whose MD5 of ``"<seed>:<id>"`` is smallest.

    Repeatable for a given seed and independent of row order; Spark computes
    it as a per-partition top-n merged once.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return source.select(id_col, h.alias("_sample_hash")).orderBy("_sample_hash", id_col).limit(n)


def spot_check(
    source: DataFrame,
    target: DataFrame,
    id_col: str,
    cols: Sequence[str],
    n: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Compare the same sampled records on both sides, column by column.

    Returns the id, a ``source_`` and ``target_`` copy of each column (target
    copies null when the target lacks the id) and ``passed``.
    """
    ids = sample_ids(source, id_col, n, seed).select(id_col)
    s = source.join(F.broadcast(ids), id_col, "left_semi").select(id_col, *cols)
    t = target.join(F.broadcast(ids), id_col, "left_semi").select(
        id_col, *[F.col(c).alias(f"_t_{c}") for c in cols]
    )
    joined = s.join(t, id_col, "left")
    passed: Column = F.lit(True)
    for c in cols:
        passed = passed & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    pairs = []
    for c in cols:
        pairs += [F.col(c).alias(f"source_{c}"), F.col(f"_t_{c}").alias(f"target_{c}")]
    return joined.select(id_col, *pairs, passed.alias("passed"))


def reconcile_columns(
    source: DataFrame, target: DataFrame, id_col: str, cols: Sequence[str]
) -> DataFrame:
    """Per column, the source rows whose id is missing from the target or
    whose value differs from the target's (two nulls are equal)."""
    t = target.select(
        id_col, F.lit(True).alias("_t_found"), *[F.col(c).alias(f"_t_{c}") for c in cols]
    )
    joined = source.select(id_col, *cols).join(t, id_col, "left")
    counts = joined.agg(
        *[
            F.count_if(F.col("_t_found").isNull() | ~F.col(c).eqNullSafe(F.col(f"_t_{c}")))
            .cast("bigint")
            .alias(c)
            for c in cols
        ]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, mismatches)").withColumn(
        "passed", F.col("mismatches") == 0
    )


def reconcile_totals(
    source: DataFrame, target: DataFrame, measures: Sequence[str], scale: int = 6
) -> DataFrame:
    """Exact totals of each measure on both sides, compared before they are
    rounded to double.

    Totals are null when a side has no rows; two nulls count as equal.
    """
    def totals(df: DataFrame, side: str) -> DataFrame:
        sums = df.agg(*[exact_sum_parts(m, scale).alias(m) for m in measures])
        stack = ", ".join(f"'{m}', `{m}`" for m in measures)
        return sums.selectExpr(f"stack({len(measures)}, {stack}) AS (measure, {side})")

    joined = totals(source, "_s").join(totals(target, "_t"), "measure")
    return joined.select(
        "measure",
        sum_of_parts("_s").alias("source_total"),
        sum_of_parts("_t").alias("target_total"),
        same_sum("_s", "_t").alias("passed"),
    )


def self_compare_mismatches(dim: DataFrame, fact: DataFrame, id_col: str, col: str) -> DataFrame:
    """A dimension compared with itself through the fact: each member paired
    with every (dimension joined to fact) row of the same id, members without
    one kept once. Counts pairs whose two values are non-null and differ;
    with unique ids that is always 0. Fact rows are counted per id first, so an
    id that most of them share is no hot key."""
    rows = fact.groupBy(id_col).agg(F.count(F.lit(1)).alias("_rows"))
    sub = dim.join(rows, id_col).select(id_col, F.col(col).alias("_other"), "_rows")
    pairs = dim.select(id_col, col).join(sub, id_col, "left")
    differ = F.when(F.col(col) != F.col("_other"), F.col("_rows")).otherwise(0)
    return pairs.agg(F.coalesce(F.sum(differ), F.lit(0)).cast("bigint").alias("mismatches"))
