"""Aggregation operators: grouped totals, duplicate keys and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum
from granary.operators.joins import small_side
from granary.sources.session import materialize

# Sub-groups a group is split into before ranking, so that one hot group is
# ranked by several tasks; each keeps its own top k, whose union holds the
# group's top k.
DEFAULT_SALT_BUCKETS = 16
# Shared hashes that are broadcast, at most; more are joined by a shuffle.
SHARED_HASHES = 2_000_000


def total_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Exact totals of ``measures`` per ``keys`` (one row overall when empty)."""
    aggs = [exact_sum(m).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def split_by_shared_hash(df: DataFrame, hash_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``hash_col`` no other row has, and all others.

    With a hash of the columns to group by, equal rows are all among the others.
    Where few rows repeat, grouping those alone saves the shuffle of all rows:
    only hashes are counted.
    """
    counts = df.groupBy(hash_col).agg(F.count(F.lit(1)).alias("_rows"))
    shared = materialize(counts.where("_rows > 1").select(hash_col), "shared-hashes")
    shared = small_side(shared, SHARED_HASHES)
    return df.join(shared, hash_col, "left_anti"), df.join(shared, hash_col, "left_semi")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    k: int,
    rank_col: str = "rank",
    tiebreak: Sequence[str] = (),
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    with_ties: bool = True,
) -> DataFrame:
    """Rows whose ``rank`` (1 + rows of the group with a strictly larger
    ``order_col``) is at most ``k``; ties at the boundary all stay.

    A group is first split into ``salt_buckets`` sub-groups by a hash of the
    row; each sub-group keeps its rows of local rank at most k, which include
    every row of global rank at most k. The final ranking then sees at most
    ``k * salt_buckets`` rows per group (plus ties), whatever the group's size.
    With ``with_ties=False`` exactly min(k, group size) rows are kept, ties
    broken by ``tiebreak`` ascending.
    """
    order = [F.col(order_col).desc(), *[F.col(c).asc() for c in tiebreak]]
    cols = df.columns
    rank_fn = F.rank if with_ties else F.row_number
    if salt_buckets > 1:
        salt = F.pmod(F.xxhash64(*cols, F.lit("salt")), F.lit(salt_buckets))
        local = Window.partitionBy(*group_cols, "_tk_salt").orderBy(*order)
        df = (
            df.withColumn("_tk_salt", salt)
            .withColumn("_tk_rank", rank_fn().over(local))
            .where(F.col("_tk_rank") <= k)
            .drop("_tk_salt", "_tk_rank")
        )
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, rank_fn().over(w).cast("int")).where(F.col(rank_col) <= k)


def ordered(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Sort ascending with nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols])
