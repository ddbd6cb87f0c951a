"""Exact sums of floating-point measures.

A double sum depends on the order in which partial sums meet, so the same
data split differently gives totals that differ in the last bits. Summing as a
decimal is exact and order-independent; the result is rounded to double once.
Spark's partial (map-side) aggregation still applies, so the shuffle carries
a few partial decimals per group and partition.

No decimal is wide enough for all doubles, so whole numbers and what follows the
decimal point are added apart. Values that aren't finite, or too large for that,
are added as doubles, and keep the total infinite where it has to be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits kept after the decimal point where totals stay decimals.
DEFAULT_SCALE = 6
# Precision of each value as a decimal; the sum widens it to 38 digits.
VALUE_PRECISION = 28
# Digits kept after the decimal point where a total becomes a double.
FINE_SCALE = 18


def as_exact(col: str | Column, scale: int = DEFAULT_SCALE) -> Column:
    """The value as a decimal rounded to ``scale`` places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({VALUE_PRECISION},{scale})")


def exact_sum_decimal(col: str | Column, scale: int = DEFAULT_SCALE) -> Column:
    """Exact decimal sum of a double column (null over no rows). Values must be
    finite and have at most 22 digits before the decimal point."""
    return F.sum(as_exact(col, scale))


def exact_sum_parts(col: str | Column, scale: int = FINE_SCALE) -> Column:
    """An aggregate that holds the exact sum of any doubles, each rounded to
    ``scale`` places. See :func:`same_sum` and :func:`sum_of_parts`."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    fits = F.abs(c) < F.lit(1e28)  # false for infinity, and for NaN, which is larger
    whole = F.when(fits, F.rint(c)).cast("decimal(28,0)")
    after_point = F.when(fits, c - F.rint(c)).cast(f"decimal({scale + 1},{scale})")
    return F.struct(
        F.sum(F.when(~fits, c)).alias("beyond"), F.sum(whole).alias("whole"), F.sum(after_point).alias("after_point")
    )


def merge_parts(parts: str | Column) -> Column:
    """An aggregate that adds up sums held by :func:`exact_sum_parts`."""
    p = F.col(parts) if isinstance(parts, str) else parts
    return F.struct(*[F.sum(p[n]).alias(n) for n in ("beyond", "whole", "after_point")])


def sum_of_parts(parts: str | Column) -> Column:
    """The total that ``parts`` hold, rounded once to double; null over no rows."""
    p = F.col(parts) if isinstance(parts, str) else parts
    beyond, whole, after_point = (p[n] for n in ("beyond", "whole", "after_point"))
    exact = F.when(
        F.abs(whole) < F.lit(10**18), (whole.cast("decimal(38,18)") + after_point).cast("double")
    ).otherwise((whole + F.round(after_point).cast("decimal(20,0)")).cast("double"))
    return F.when(beyond.isNull(), exact).otherwise(beyond + F.coalesce(exact, F.lit(0.0)))


def same_sum(parts: str, others: str) -> Column:
    """Whether two sums are equal before rounding; two sums of nothing are."""
    same = F.col(f"{parts}.beyond").eqNullSafe(F.col(f"{others}.beyond"))
    (whole, rest), (other_whole, other_rest) = (
        (F.col(f"{p}.whole") + F.floor(f"{p}.after_point"), F.col(f"{p}.after_point") - F.floor(f"{p}.after_point"))
        for p in (parts, others)
    )
    return same & whole.eqNullSafe(other_whole) & rest.eqNullSafe(other_rest)


def exact_sum(col: str | Column) -> Column:
    """Exact sum of a double column, rounded once to double."""
    return sum_of_parts(exact_sum_parts(col))
