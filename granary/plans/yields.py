"""Predict crop yields from place, crop, season, area and rainfall.

Categories are encoded by the mean log yield of the rows that share them, from
the crop down to the crop in one district: each finer mean is drawn towards the
coarser one, the more so the fewer rows it has. A row never contributes to its
own encoding, so the linear model on top learns what the means are worth for
rows it hasn't seen. Means are small tables found by one aggregation each.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.joins import small_side
from granary.plans.staging import staging_from_tables
from granary.sources.session import materialize

# From coarse to fine; each adds to the columns of the one before.
LEVELS = {
    "by_crop": ["crop"],
    "by_units": ["crop", "area_units", "production_units"],
    "by_season": ["crop", "area_units", "production_units", "season"],
    "by_state": ["crop", "area_units", "production_units", "season", "state"],
    "by_district": ["crop", "area_units", "production_units", "season", "state", "district"],
}
# How many rows a coarser mean counts as.
DRAW = 5.0
HELD_OUT_EVERY = 5


def encode_categories(rows: DataFrame) -> DataFrame:
    """``rows`` with one column per level: the mean of ``target`` over the other
    rows of the same categories. Rows whose target is null get an encoding, too,
    but add nothing to others'.

    Totals of all levels are brought together for each of the finest categories,
    so rows meet them in one join. It is stored, since models read it several times.
    """
    own = F.coalesce("target", F.lit(0.0))
    counted = F.when(F.col("target").isNull(), 0).otherwise(1)
    coarser = F.lit(rows.agg(F.coalesce(F.avg("target"), F.lit(0.0))).first()[0])
    finest = [*LEVELS.values()][-1]
    sums = F.coalesce(F.sum("target"), F.lit(0.0)).alias("total"), F.count("target").alias("n")
    found = materialize(rows.groupBy(*finest).agg(*sums), "categories")
    totals = found.select(*finest)
    for name, keys in LEVELS.items():
        level = found.groupBy(*keys).agg(F.sum("total").alias(f"{name}_total"), F.sum("n").alias(f"{name}_n"))
        totals = totals.join(small_side(level), keys)
    encoded = materialize(rows.join(small_side(materialize(totals, "category-totals")), finest), "categorized-rows")
    for name in LEVELS:
        mean = (F.col(f"{name}_total") - own + DRAW * coarser) / (F.col(f"{name}_n") - counted + DRAW)
        encoded = encoded.withColumn(name, mean)
        coarser = F.col(name)
    return encoded.select(*rows.columns, *LEVELS)


def predict_yields(staging: DataFrame, held_out: str = f"year % {HELD_OUT_EVERY} = 0") -> DataFrame:
    """Predicted yields of the rows of ``staging`` that ``held_out`` selects,
    learned from the others; crops that no other row has are left out."""
    target = F.log1p(F.least(F.greatest("yield", F.lit(0.0)), F.lit(1e300)))
    area = F.log1p(F.least(F.greatest("area", F.lit(0.0)), F.lit(1e300)))
    rows = staging.withColumns(
        {"unseen": F.expr(held_out), "target": F.when(~F.expr(held_out), target), "log_area": area,
         "rain": F.least(F.greatest("annual_rainfall", F.lit(0.0)), F.lit(1e5)) / 1000}
    )
    known = materialize(rows.where("not unseen").select("crop").distinct(), "known-crops")
    if known.isEmpty():
        return staging.where("false").select("agri_id", "crop", "yield", F.col("yield").alias("predicted_yield"))
    rows = rows.select("agri_id", "yield", "unseen", "target", "log_area", "rain", *[*LEVELS.values()][-1])
    encoded = encode_categories(rows.join(small_side(known), "crop", "left_semi"))
    features = VectorAssembler(inputCols=[*LEVELS, "log_area", "rain"], outputCol="features").transform(encoded)
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=1e-4).fit(features.where("not unseen"))
    predicted = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_yield")
    return model.transform(features.where("unseen")).select("agri_id", "crop", "yield", predicted)


def yield_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yields of every fifth year as predicted from the other years."""
    return predict_yields(staging_from_tables(spark, tables_dir))
