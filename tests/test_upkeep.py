"""Stored upkeep: corrections and refreshes rewrite stored tables, checks read
them; similar sets are found without comparing all pairs."""

from __future__ import annotations

import itertools
import random

from granary.operators.similarity import candidate_pairs, connected_components, jaccard_links, jaccard_pairs, token_sets
from granary.plans import checks, districts
from granary.plans.staging import staging_rows_from_tables


def test_similar_sets_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    sets = {0: {"a"}, 1: {"a"}, 2: {"a", "b"}}
    for i in range(3, 120):
        near = set(sets[draw.randrange(len(sets))])
        near ^= set(draw.sample("abcdefghijklmnopqrstuvwxyz", draw.choice([0, 1, 2, 14])))
        sets[i] = near or {"z"}
    rows = spark.createDataFrame([(i, t) for i, s in sets.items() for t in s], "id int, token string")
    for threshold in (0.6, 0.8, 1.0):
        found = {(r.id_a, r.id_b): r.shared for r in jaccard_pairs(rows, ["id"], "token", threshold).collect()}
        expected = {
            (i, j): len(sets[i] & sets[j])
            for i, j in itertools.combinations(sets, 2)
            if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9
        }
        assert found == expected


def test_few_districts_are_compared_and_groups_follow_links(spark, medium_dir):
    staging = staging_rows_from_tables(spark, medium_dir)
    sets = token_sets(staging, districts.DISTRICT, "crop", 5)
    assert candidate_pairs(sets, districts.DISTRICT, 0.8).count() <= sets.count()
    links = districts.similar_districts(staging).collect()
    groups = {(r.state, r.district): (r.group_state, r.group_district) for r in districts.similar_district_groups(spark, medium_dir).collect()}
    assert len(links) > 0
    assert all(groups[r.state_a, r.district_a] == groups[r.state_b, r.district_b] for r in links)
    assert set(groups) == {p for r in links for p in ((r.state_a, r.district_a), (r.state_b, r.district_b))}


def test_keys_of_similar_sets_are_never_sent_whole_to_every_task(spark, scratch_dir):
    # Few bytes when stored, hundreds of keys for each set when compared.
    spark.range(500).selectExpr("id", "transform(sequence(0, 20), x -> x * 3 + (id + x) % 3) AS tokens").write.parquet(f"{scratch_dir}/sets")
    pairs = candidate_pairs(spark.read.parquet(f"{scratch_dir}/sets"), ["id"], 0.8)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_equal_sets_make_few_links_and_the_same_groups(spark):
    sets = [(i, t) for i in range(300) for t in ("abcdefghij" if i % 3 else "abcdefghi" if i % 2 else "uvwxyz")]
    rows = spark.createDataFrame(sets, "id int, token string")
    links, pairs = jaccard_links(rows, ["id"], "token", 0.8), jaccard_pairs(rows, ["id"], "token", 0.8)
    assert links.count() < 300 < pairs.count()
    groups, expected = (connected_components(x, "id_a", "id_b") for x in (links, pairs))
    assert groups.count() == 300 and groups.exceptAll(expected).isEmpty()
