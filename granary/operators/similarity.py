"""Set-similarity join and connected components on DataFrames.

``jaccard_pairs`` finds every pair of entities whose token sets have Jaccard
similarity of at least ``threshold`` without comparing all pairs. Two such sets
of sizes a and b differ in at most ``h = (a + b) * (1 - threshold) / (1 +
threshold)`` tokens. With the tokens split into ``h + 3`` parts, they agree on
at least three whole parts, so any three parts together make a key, and sets
sharing a key are compared. The result is exact. A set has about h^3 / 6 keys
for each size its partners can have, which suits sets of up to some dozens of
tokens, also where there are few different tokens.

``connected_components`` labels each vertex with the smallest vertex of its
component, in a number of rounds that grows with the logarithm of the longest
path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.operators.ids import assign_ids
from granary.sources.files import spread
from granary.sources.session import materialize


def _less(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Lexicographic ``a < b`` over column tuples."""
    out = F.lit(False)
    for i in reversed(range(len(a))):
        out = (a[i] < b[i]) | ((a[i] == b[i]) & out)
    return out


def candidate_pairs(sets: DataFrame, entity: Sequence[str], threshold: float) -> DataFrame:
    """Pairs of entities that can reach ``threshold``, among them all that do.

    ``sets`` has one row per entity with ``tokens``, an array of distinct
    integers. Returns ``<e>_a`` and ``<e>_b`` for each entity column.
    """
    size, slack = F.size("tokens"), 1e-9
    partners = F.sequence(F.ceil(size * threshold - slack), F.floor(size / threshold + slack))
    # The sets are few bytes and much work, so every core takes a part of them.
    by_size = spread(sets).select(*entity, "tokens", size.cast("long").alias("_size"), F.explode(partners).alias("_other"))
    differing = (F.col("_size") + F.col("_other")) * ((1 - threshold) / (1 + threshold))
    by_size = by_size.withColumn("_parts", F.floor(differing + slack) + 3)

    def upto(first: Column | int, last: int) -> Column:
        return F.sequence(first if isinstance(first, Column) else F.lit(first).cast("long"), F.col("_parts") - last)

    def content(part: Column) -> Column:
        return F.xxhash64(part, F.filter("tokens", lambda t: F.pmod(t, F.col("_parts")) == part))

    held = by_size.withColumn("_held", F.transform(upto(0, 1), content))

    def at(i: Column) -> Column:
        return F.get("_held", i.cast("int"))

    sizes = [F.least("_size", "_other"), F.greatest("_size", "_other")]
    threes = F.flatten(
        F.transform(
            upto(0, 3),
            lambda i: F.flatten(
                F.transform(
                    upto(i + 1, 2),
                    lambda j: F.transform(upto(j + 1, 1), lambda k: F.xxhash64(*sizes, at(i), at(j), at(k))),
                )
            ),
        )
    )
    keys = held.select(*entity, "_size", "_other", F.explode(threes).alias("_key"))
    ea, eb = [F.col(f"{c}_a") for c in entity], [F.col(f"{c}_b") for c in entity]
    smaller = keys.where("_size <= _other").select(*[F.col(c).alias(f"{c}_a") for c in entity], "_key", "_size", "_other")
    larger = keys.where("_size >= _other").select(*[F.col(c).alias(f"{c}_b") for c in entity], "_key")
    # A set has hundreds of keys, which Spark's size estimate leaves out, so the
    # join is told to shuffle them instead of sending them all to every task.
    met = smaller.join(larger.hint("merge"), "_key").where((F.col("_size") < F.col("_other")) | _less(ea, eb))
    swapped = _less(eb, ea)
    first = [F.when(swapped, b).otherwise(a).alias(f"{c}_a") for c, a, b in zip(entity, ea, eb, strict=True)]
    second = [F.when(swapped, a).otherwise(b).alias(f"{c}_b") for c, a, b in zip(entity, ea, eb, strict=True)]
    return met.select(*first, *second).distinct()


def token_sets(memberships: DataFrame, entity: Sequence[str], token: str, min_size: int = 1) -> DataFrame:
    """One row per entity with ``tokens``, its distinct tokens as sorted numbers.
    Numbers follow frequency, so common tokens fall into different parts."""
    sets = materialize(memberships.select(*entity, token).distinct(), "set-tokens")
    freq = sets.groupBy(token).agg(F.count(F.lit(1)).alias("_freq"))
    number = assign_ids(freq, "_number", ["_freq", token]).select(token, "_number")
    return (
        sets.join(number, token)
        .groupBy(*entity)
        .agg(F.sort_array(F.collect_list("_number")).alias("tokens"))
        .where(F.size("tokens") >= min_size)
    )


def _similar_sets(
    memberships: DataFrame, entity: Sequence[str], token: str, threshold: float, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """The entities with the number of their token set (``_set``), and the pairs
    of different sets that are similar enough. Equal sets are compared once."""
    sets = materialize(token_sets(memberships, entity, token, min_size), "token-sets")
    numbered = sets.select("tokens").distinct().withColumn("_set", F.monotonically_increasing_id())
    numbered = materialize(numbered, "distinct-sets")
    members = materialize(sets.join(numbered, "tokens").select(*entity, "_set", F.size("tokens").alias("_size")), "set-members")
    pairs = candidate_pairs(numbered, ["_set"], threshold)
    for side in ("a", "b"):
        pairs = pairs.join(numbered.select(F.col("_set").alias(f"_set_{side}"), F.col("tokens").alias(f"_{side}")), f"_set_{side}")
    shared = F.size(F.array_intersect("_a", "_b")).cast("long")
    similar = (
        pairs.withColumn("shared", shared)
        .withColumn("jaccard", F.col("shared") / (F.size("_a") + F.size("_b") - F.col("shared")))
        .where(F.col("jaccard") >= threshold - 1e-12)
        .select("_set_a", "_set_b", "shared", "jaccard")
    )
    return members, materialize(similar, "similar-sets")


def jaccard_pairs(
    memberships: DataFrame,
    entity: Sequence[str],
    token: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Pairs of entities with Jaccard similarity at least ``threshold``.

    ``memberships`` holds one row per (entity, token), repeats allowed.
    Returns ``<e>_a`` and ``<e>_b`` for each entity column (a before b in
    ascending entity order), ``shared`` and ``jaccard``.
    """
    entity = list(entity)
    members, similar = _similar_sets(memberships, entity, token, threshold, min_size)
    a, b = (members.select(F.struct(*entity).alias(side), F.col("_set").alias(f"_set_{side}"), "_size") for side in "ab")
    equal = a.join(b.drop("_size"), F.col("_set_a") == F.col("_set_b")).where("a < b")
    equal = equal.select("a", "b", F.col("_size").cast("long").alias("shared"), F.lit(1.0).alias("jaccard"))
    unequal = similar.join(a.drop("_size"), "_set_a").join(b.drop("_size"), "_set_b")
    unequal = unequal.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared", "jaccard")
    return equal.unionByName(unequal).select(
        *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in entity], "shared", "jaccard"
    )


def jaccard_links(
    memberships: DataFrame,
    entity: Sequence[str],
    token: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Links that join the same entities to groups as all ``jaccard_pairs`` do.

    Entities with equal sets are linked to the first of them only, and similar
    sets through their first entities, so many equal sets make few links.
    Returns ``<e>_a`` and ``<e>_b`` for each entity column.
    """
    entity = list(entity)
    members, similar = _similar_sets(memberships, entity, token, threshold, min_size)
    first = materialize(members.groupBy("_set").agg(F.min(F.struct(*entity)).alias("first")), "first-members")
    equal = members.join(first, "_set").select(F.col("first").alias("a"), F.struct(*entity).alias("b")).where("a != b")
    for side in "ab":
        similar = similar.join(first.select(F.col("_set").alias(f"_set_{side}"), F.col("first").alias(side)), f"_set_{side}")
    links = equal.unionByName(similar.select("a", "b"))
    return links.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in entity])


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``least``, the smallest of u's neighbours and u.

    Aggregation combines before its shuffle and the join can split a hot
    vertex, so a hub with most of the edges is no single task's work.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least.select("u", F.least("u", "least").alias("least")), "u")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(vertex, label)`` for every vertex on an edge, the label being the
    smallest vertex of its connected component. Vertices must be comparable
    (any orderable type, structs included).

    Large-star and small-star steps alternate: the first connects each
    vertex's larger neighbours to its smallest one, the second its smaller
    ones. The edges end as one star per component after a number of rounds that
    grows with the logarithm of the longest path. Each round's edges are stored
    under the checkpoint folder, so the plan does not grow with the rounds.
    """
    star = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where("u != v")
    star = materialize(star, "cc-edges")
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _neighbour_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _neighbour_minimum(large)
        pairs = F.array(
            F.struct(F.col("u").alias("u"), F.col("least").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("least").alias("v")),
        )
        star = materialize(small.select(F.inline(pairs)).where("u != v").distinct(), "cc-edges")
        # In a finished star every vertex has one label: its centre, or itself.
        named = F.array(
            F.struct(F.col("u").alias("vertex"), F.col("v").alias("label")),
            F.struct(F.col("v").alias("vertex"), F.col("v").alias("label")),
        )
        labels = star.select(F.inline(named)).groupBy("vertex").agg(
            F.min("label").alias("label"), (F.min("label") != F.max("label")).alias("open")
        )
        labels = materialize(labels, "cc-labels")
        if labels.where("open").isEmpty():
            return labels.drop("open")
