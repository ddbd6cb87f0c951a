"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from granary.llm import shingle_join


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def groups_by_brute_force(rows, n: int, percent: int) -> list[list[int]]:
    sets = [shingles(t, n) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    members = defaultdict(list)
    for i, g in enumerate(group):
        members[g].append(i)
    return list(members.values())


@pytest.mark.parametrize("block_shingles", [shingle_join.BLOCK_SHINGLES, 400])
@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_brute_force(documents, rows, monkeypatch, n, percent, block_shingles):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block_shingles)
    expected = Counter()
    for members in groups_by_brute_force(rows, n, percent):
        ids = [rows[i][0] for i in members if rows[i][0] is not None]
        for i in members:
            expected[rows[i][0], len(shingles(rows[i][1], n)), min(ids, default=None)] += 1
    got = Counter(tuple(r) for r in shingle_join.near_duplicate_groups(documents, n, percent).collect())
    assert got == expected


def test_one_row_of_each_group_stays(documents, rows):
    kept = shingle_join.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    texts = Counter(r.text for r in kept.collect())
    for members in groups_by_brute_force(rows, 5, 80):
        assert sum(texts[t] for t in {rows[i][1] for i in members}) == (1 if shingles(rows[members[0]][1], 5) else texts[rows[members[0]][1]])
    assert kept.count() == len(groups_by_brute_force(rows, 5, 80))


def test_empty_table(documents):
    assert shingle_join.near_duplicate_groups(documents.where("false")).count() == 0


def test_texts_that_stay_are_not_shuffled(spark, documents, monkeypatch, capsys):
    monkeypatch.setattr(shingle_join, "BROADCAST_SETS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shingle_join.without_near_duplicates(documents.dropDuplicates(["doc_id"])).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sizes_of_linked_sets_are_on_neighbouring_rungs(spark, percent):
    sizes = spark.range(1, 600).select(F.col("id").alias("a"), F.explode(F.sequence("id", F.floor(F.col("id") * 100 / percent))).alias("b"))
    apart = F.abs(shingle_join._rung(F.col("a"), percent) - shingle_join._rung(F.col("b"), percent))
    assert sizes.where(apart > 1).isEmpty()
