"""Projection operators: renaming, positional drops, null handling."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snake_case(name: str) -> str:
    """``"Area Units"`` -> ``"area_units"``."""
    return re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()


def conform_names(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns: explicit ``renames`` first, the rest to snake_case."""
    renames = dict(renames or {})
    return df.toDF(*[renames.get(c, snake_case(c)) for c in df.columns])


def drop_at(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Drop columns by position, all positions taken from the input's columns.

    Positions are resolved to column objects before anything is dropped, so
    dropping position 3 after position 0 still removes the input's fourth
    column, and duplicate names on the two sides of a join stay distinct.
    """
    names = df.columns
    dropped = set(positions)
    keep = [i for i in range(len(names)) if i not in dropped]
    return df.toDF(*[f"_pos{i}" for i in range(len(names))]).select(
        *[F.col(f"_pos{i}").alias(names[i]) for i in keep]
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows holding a null, or a NaN, in any (or any ``subset``) column.

    Empty strings are values and stay.
    """
    return df.na.drop("any", subset=list(subset) if subset else None)


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row with each column's number of nulls (NaN and '' are values).

    A single aggregation pass; partial counts combine map-side.
    """
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
