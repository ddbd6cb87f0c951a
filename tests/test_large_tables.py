"""Steps that must not move or sort more rows than they need on large tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from granary.operators import ids
from granary.operators.joins import without_keys


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_sorted_ranges_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ids, "ROWS_PER_RANGE", 1000)
    # Few distinct values, so the stored file is tiny.
    out = ids.assign_ids(spark.range(40_000).select((F.col("id") % 7).alias("k")), "id", ["k"])
    # Each task writes the range that it sorted to a file of its own.
    assert out.count() == 40_000 and len(out.inputFiles()) >= 40


def test_rows_without_keys_are_the_same_for_many_keys(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 10 != 0, F.col("id") % 700).cast("int").alias("a"), (F.col("id") % 3).cast("string").alias("b"), "id"
    )
    keys = spark.range(0, 700, 2).select(F.col("id").alias("a"), F.lit("1").alias("b")).unionByName(
        spark.createDataFrame([(None, "1")], "a long, b string")
    )
    few, many = without_keys(rows, keys, ["a", "b"]), without_keys(rows, keys, ["a", "b"], row_limit=10)
    assert few.columns == many.columns == rows.columns
    expected = [repr(r) for r in rows.collect() if r.a is None or r.b != "1" or r.a % 2]
    assert 0 < len(expected) < 3000
    assert _bag(few) == _bag(many) == sorted(expected)
