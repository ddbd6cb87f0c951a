"""Properties of the gap-free id operator and the generic operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from granary.operators.aggregates import split_by_shared_hash, top_k_per_group
from granary.operators.columns import drop_at, null_profile
from granary.operators.ids import assign_ids
from granary.operators.joins import DuplicateKeyError, enrich
from granary.operators.similarity import connected_components
from granary.plans.staging import STAGING_ORDER, staging_rows_from_tables


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_distributed_ids_equal_single_task(spark, odd_dir):
    rows = staging_rows_from_tables(spark, odd_dir)
    one = assign_ids(rows, "agri_id", STAGING_ORDER)
    many = assign_ids(rows.repartition(5), "agri_id", STAGING_ORDER, single_task_limit=None, num_partitions=7)
    ids = [r.agri_id for r in many.select("agri_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert _bag(one) == _bag(many)


def test_ids_with_identical_rows_and_offset(spark):
    df = spark.createDataFrame([("a", 1)] * 50 + [("b", 2)] * 3 + [(None, 0)], "k string, v int")
    out = assign_ids(df, "id", ["k", "v"], start=101, single_task_limit=None, num_partitions=4)
    got = sorted((r.id, r.k) for r in out.collect())
    assert [i for i, _ in got] == list(range(101, 155))
    assert got[0][1] is None and got[1][1] == "a" and got[-1][1] == "b"


def test_drop_at_resolves_positions_first(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert drop_at(df, [0, 3]).columns == ["b", "c"]


def test_null_profile_ignores_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "")], "x double, y string")
    assert tuple(null_profile(df).first()) == (0, 1)


def test_enrich_validates_lookup(spark):
    left = spark.createDataFrame([("a", 1)], "k string, v int")
    right = spark.createDataFrame([("a", 1), ("a", 2)], "kk string, w int")
    assert enrich(left, right, {"k": "kk"}).count() == 2
    try:
        enrich(left, right, {"k": "kk"}, validate=True)
    except DuplicateKeyError:
        pass
    else:
        raise AssertionError("duplicate lookup key not reported")


def test_top_k_matches_plain_rank(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 101).cast("double").alias("v")
    )
    salted = top_k_per_group(df, ["g"], "v", 5, salt_buckets=8)
    plain = top_k_per_group(df, ["g"], "v", 5, salt_buckets=1)
    assert _bag(salted) == _bag(plain)


def test_connected_components_against_brute_force(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 3), (20, 21), (21, 22), (22, 20)]
    df = spark.createDataFrame(edges, "a long, b long")
    labels = {r.vertex: r.label for r in connected_components(df, "a", "b").collect()}
    groups = {}
    for a, b in edges:
        ga, gb = groups.get(a, {a}), groups.get(b, {b})
        merged = ga | gb
        for v in merged:
            groups[v] = merged
    assert labels == {v: min(g) for v, g in groups.items()}


def test_ids_spread_a_block_of_identical_rows(spark):
    # A third of the rows are one repeated value; they must not all land in one task.
    hot = spark.range(0, 9000).select(F.lit("hot").alias("k"), F.lit(1).alias("v"))
    rest = spark.range(0, 18000).select(F.col("id").cast("string").alias("k"), F.col("id").cast("int").alias("v"))
    out = assign_ids(hot.unionByName(rest), "id", ["k", "v"], single_task_limit=None, num_partitions=8)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 27000 and max(sizes) < 9000
    ids = [r.id for r in out.where(F.col("k") == "hot").select("id").collect()]
    assert len(ids) == 9000 and max(ids) - min(ids) == 8999


def test_only_rows_that_share_a_hash_are_set_apart(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("a", 1.0), (None, None), (None, None), ("c", None)], "k string, v double")
    alone, shared = split_by_shared_hash(rows.withColumn("h", F.xxhash64("k", "v")), "h")
    assert sorted(r.k for r in alone.collect()) == ["b", "c"]
    assert sorted(str(r.k) for r in shared.collect()) == ["None", "None", "a", "a"]


def test_repeated_lines_are_counted_without_moving_the_others(spark, small_dir):
    from granary.plans.quality import exact_duplicates
    from granary.sources.files import read_crop_lines

    plan = exact_duplicates(read_crop_lines(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan.split("Aggregate")[-1]
