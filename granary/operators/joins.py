"""Equi-joins of the warehouse: enrichment, key lookup and star joins.

A side is broadcast only after a count has shown it is within
``BROADCAST_ROW_LIMIT`` rows. A larger side is joined by a shuffle join, and
adaptive execution may still switch to a broadcast once it has measured the
side at run time.
"""

from __future__ import annotations

import weakref
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000
# Bits that stand for the hashes of many keys, 64 to a broadcast row.
KEY_BITS = 1 << 26


# Row counts already proven for DataFrames (e.g. a dimension counted while it
# was numbered), so a later size check does not run another job.
_KNOWN_ROWS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def note_row_count(df: DataFrame, rows: int) -> DataFrame:
    """Record that ``df`` holds exactly ``rows`` rows; returns ``df``."""
    _KNOWN_ROWS[df] = rows
    return df


def small_side(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven within the limit."""
    rows = _KNOWN_ROWS.get(df)
    if rows is None:
        rows = df.limit(row_limit + 1).count()
    if rows <= row_limit:
        return F.broadcast(df)
    return df


def without_keys(df: DataFrame, keys: DataFrame, on: Sequence[str], row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns equal no row of ``keys``; nulls equal nothing.

    When there are too many keys to broadcast, the bits at their hashes are. A row
    whose bit is not set has none of the keys and stays where it is; only the others
    are shuffled and compared with the keys themselves.
    """
    # Equal values of different types would have different hashes.
    keys = keys.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in on])
    if keys.limit(row_limit + 1).count() <= row_limit:
        return df.join(F.broadcast(keys), list(on), "left_anti").select(*df.columns)
    place = F.pmod(F.xxhash64(*on), F.lit(KEY_BITS))
    bit = F.expr("shiftleft(1L, cast(_place & 63 as int))")
    held = keys.withColumn("_place", place).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = df.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(F.broadcast(held), "_word", "left")
    possible = F.coalesce(F.col("_bits").bitwiseAND(bit), F.lit(0)) != 0
    rest = marked.where(possible).select(*df.columns).join(keys, list(on), "left_anti")
    return marked.where(~possible).select(*df.columns).unionByName(rest.select(*df.columns))


def _condition(left: DataFrame, right: DataFrame, on: Mapping[str, str], null_safe: bool) -> Column:
    conds = [
        left[lc].eqNullSafe(right[rc]) if null_safe else left[lc] == right[rc]
        for lc, rc in on.items()
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return cond


class DuplicateKeyError(ValueError):
    """The lookup side of an enrichment join holds a key more than once."""


def enrich(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    validate: bool = False,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``left[k] == right[on[k]]``, keeping all
    columns of both sides (left first). Nulls never pair; a left row pairing
    with k right rows appears k times. With ``validate=True`` the right side
    must hold each key at most once, or :class:`DuplicateKeyError` is raised.
    """
    if validate:
        keys = list(on.values())
        dup = right.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"lookup side repeats key {dup[0].asDict()}")
    r = small_side(right, row_limit)
    return left.join(r, _condition(left, right, on, False), how)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Inner-join ``fact`` to ``dim`` on the shared ``keys`` columns, adding
    the ``keep`` columns of ``dim``."""
    d = small_side(dim, row_limit).select(*dict.fromkeys([*keys, *keep]))
    return fact.join(d, list(keys), "inner")
