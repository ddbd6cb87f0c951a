"""Districts compared by what they grow: similar crop sets, groups of
near-identical districts (such as districts split from a common parent) and
clusters of similar crop-area mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.similarity import connected_components, jaccard_links, jaccard_pairs
from granary.plans.staging import STAGING_ROWS_SQL, staging_rows_from_tables

DISTRICT = ["state", "district"]
SIMILAR_ENOUGH = 0.8
MIN_CROPS = 5


def similar_districts(staging: DataFrame, threshold: float = SIMILAR_ENOUGH, min_crops: int = MIN_CROPS) -> DataFrame:
    """Pairs of districts, each growing at least ``min_crops`` crops, whose
    crop sets have Jaccard similarity of at least ``threshold``."""
    pairs = jaccard_pairs(staging.select(*DISTRICT, "crop"), DISTRICT, "crop", threshold, min_crops)
    return pairs.select(
        "state_a", "district_a", "state_b", "district_b",
        F.col("shared").alias("shared_crops"), "jaccard",
    )


def similar_crop_mix_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of districts that grow nearly the same set of crops."""
    return similar_districts(staging_rows_from_tables(spark, tables_dir))


def district_groups(links: DataFrame) -> DataFrame:
    """Districts joined by chains of links, labelled by their group's
    smallest (state, district), with the group's size."""
    edges = links.select(
        F.struct(F.col("state_a").alias("state"), F.col("district_a").alias("district")).alias("a"),
        F.struct(F.col("state_b").alias("state"), F.col("district_b").alias("district")).alias("b"),
    )
    labels = connected_components(edges, "a", "b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex.state").alias("state"),
        F.col("vertex.district").alias("district"),
        F.col("label.state").alias("group_state"),
        F.col("label.district").alias("group_district"),
        "group_size",
    )


def similar_district_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of districts connected by near-identical crop mixes."""
    crops = staging_rows_from_tables(spark, tables_dir).select(*DISTRICT, "crop")
    return district_groups(jaccard_links(crops, DISTRICT, "crop", SIMILAR_ENOUGH, MIN_CROPS))


def crop_area_shares(staging: DataFrame) -> DataFrame:
    """Each district's share of sown area per crop (rows with area above 0)."""
    per = (
        staging.where(F.col("area") > 0)
        .groupBy(*DISTRICT, "crop")
        .agg(F.sum("area").alias("a"))
    )
    total = per.groupBy(*DISTRICT).agg(F.sum("a").alias("t"))
    return per.join(total, DISTRICT).select(*DISTRICT, "crop", (F.col("a") / F.col("t")).alias("share"))


def mix_clusters(staging: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster districts by crop-area shares with Spark ML's k-means.

    The share vectors are sparse (one entry per crop a district grows), built
    by indexing crops with ``StringIndexer`` and assembling per district.
    Returns ``state, district, cluster`` and the squared distance to the
    district's cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector, vector_to_array

    shares = crop_area_shares(staging)
    indexer = StringIndexer(inputCol="crop", outputCol="crop_index").fit(shares)
    width = len(indexer.labels)
    indexed = indexer.transform(shares)
    dense = indexed.groupBy(*DISTRICT).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("crop_index").cast("int"), "share"))).alias("m")
    )
    features = dense.select(
        *DISTRICT,
        array_to_vector(
            F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
        ).alias("features"),
    ).cache()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    out = model.transform(features)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array("features")
    dist = F.aggregate(
        F.zip_with(feats, centre_arr[F.col("cluster")], lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return out.select(*DISTRICT, F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


def district_crop_mix_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of districts with similar crop-area mix."""
    return mix_clusters(staging_rows_from_tables(spark, tables_dir))


# DuckDB reference: all district pairs compared directly (used as a brute-force check).
SIMILAR_CROP_MIX_DISTRICTS_SQL = f"""
WITH s AS (SELECT DISTINCT state, district, crop FROM ({STAGING_ROWS_SQL}) x),
n AS (SELECT state, district, count(*) c FROM s GROUP BY ALL HAVING count(*) >= 5),
p AS (SELECT a.state sa, a.district da, b.state sb, b.district db, count(*) shared
      FROM s a JOIN s b ON a.crop = b.crop AND (a.state < b.state OR (a.state = b.state AND a.district < b.district))
      GROUP BY ALL)
SELECT sa AS state_a, da AS district_a, sb AS state_b, db AS district_b, shared AS shared_crops,
       shared / (na.c + nb.c - shared) AS jaccard
FROM p JOIN n na ON na.state = sa AND na.district = da JOIN n nb ON nb.state = sb AND nb.district = db
WHERE shared / (na.c + nb.c - shared) >= 0.8
"""
