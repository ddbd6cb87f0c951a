"""Gap-free, repeatable row ids without a single-task sort.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead:

1. The input is written once as Parquet under the shared checkpoint folder,
   with its input position as a final tie-break. The size check (Parquet
   metadata), the range sampling pass and the shuffle then read stored rows
   instead of recomputing the input three times, and a retried task can no
   longer see different rows.
2. The rows are range-partitioned on the full sort key plus the tie-break
   (Spark samples the key to pick balanced bounds, so a hot leading value
   such as one large state, or even a block of identical rows, is split
   across tasks), sorted within each partition and tagged with their
   position, and written again, which fixes the positions.
3. Each partition's row count (one row per partition, a size bounded by the
   partition count) gives a running offset that is broadcast back.

Rows that tie on every sort column are identical, so the numbering is one
fixed bag whatever the input layout. The number of range partitions follows
the number of rows, not the size of the stored files: sorted columns are stored
in a few bytes a row, but a task sorts the rows as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.sources.session import materialize

# Inputs proven to hold at most this many rows (dimension members, for
# example) are numbered by one window task; larger ones use the distributed
# method.
SINGLE_TASK_LIMIT = 10_000
# Rows that one task sorts, about: some 300 MB for rows of a dozen columns.
ROWS_PER_RANGE = 1_500_000

_POSITION_BITS = 33
_TIE = "_gr_tie"


def _sort_orders(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _window_ids(df: DataFrame, id_col: str, orders: list[Column], start: int) -> DataFrame:
    w = Window.orderBy(*orders)
    return df.select(
        (F.row_number().over(w) + F.lit(start - 1)).cast("bigint").alias(id_col), *df.columns
    )


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    start: int = 1,
    num_partitions: int | None = None,
    single_task_limit: int | None = SINGLE_TASK_LIMIT,
    row_count: int | None = None,
    stable_input: bool = False,
) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ``order_by`` order.

    Returns ``id_col`` (bigint) followed by the columns of ``df``. Strings sort
    by code point and nulls first, as Spark orders them ascending. Large
    inputs come back backed by Parquet in the checkpoint folder, so readers
    do not recompute the input and ids never move. ``row_count``, when the
    caller has counted the input, lets a small input skip the materialisation.
    ``stable_input=True`` says the input is a deterministic plan over stored
    files (for example a projection of a stored table), so it can be read
    twice and is not copied first.
    """
    orders = _sort_orders(order_by)
    if single_task_limit is not None and row_count is not None and row_count <= single_task_limit:
        # Proven small: one task numbers it. Ties are identical rows, so a
        # recomputation gives the same bag; caching only saves the work.
        return _window_ids(df, id_col, orders, start).cache()
    tagged_input = df.withColumn(_TIE, F.monotonically_increasing_id())
    stored = tagged_input if stable_input else materialize(tagged_input, "ids-input")
    rows = stored.count()
    if single_task_limit is not None and rows <= single_task_limit:
        return _window_ids(stored.drop(_TIE), id_col, orders, start)
    ranges = num_partitions or max(
        int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_RANGE)
    )
    return _assign_ids_distributed(stored, id_col, orders, start, ranges)


def _assign_ids_distributed(
    stored: DataFrame,
    id_col: str,
    orders: list[Column],
    start: int,
    ranges: int,
) -> DataFrame:
    cols = [c for c in stored.columns if c != _TIE]
    tie = F.col(_TIE).asc()
    tagged = materialize(
        stored.repartitionByRange(ranges, *orders, tie)
        .sortWithinPartitions(*orders, tie)
        .withColumn("_gr_pos", F.monotonically_increasing_id())
        .drop(_TIE),
        "ids-tagged",
    )
    part = F.shiftrightunsigned("_gr_pos", _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_gr_part")).agg(F.count(F.lit(1)).alias("_gr_n"))
    before = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_gr_part", F.coalesce(F.sum("_gr_n").over(before), F.lit(0)).alias("_gr_offset")
    )
    index = F.col("_gr_pos") - F.shiftleft(F.col("_gr_part"), _POSITION_BITS)
    return (
        tagged.withColumn("_gr_part", part)
        .join(F.broadcast(offsets), "_gr_part")
        .select((F.lit(start) + F.col("_gr_offset") + index).cast("bigint").alias(id_col), *cols)
    )
