"""Rainfall reports: anomalies, coverage of crop years and gap filling.

The rainfall series has one row per state and year at most a few times over,
so it stays small whatever the crop data grows to; crop-side inputs are first
reduced to distinct (state, year) pairs before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators.joins import small_side
from granary.plans.landing import CROP_LANDING_SQL, RAINFALL_LANDING_SQL, land_crops, land_rainfall
from granary.sources.files import read_crop_lines, read_rainfall


def state_year_rainfall(rainfall: DataFrame) -> DataFrame:
    """Mean annual rainfall per state and year over rows with a value."""
    return (
        rainfall.where(F.col("annual").isNotNull())
        .groupBy("states", "years")
        .agg(F.avg("annual").alias("annual"))
    )


def anomalies(rainfall: DataFrame) -> DataFrame:
    """Standardised anomaly of each state-year against the state's record."""
    yearly = state_year_rainfall(rainfall)
    w = Window.partitionBy("states")
    mean = F.avg("annual").over(w)
    sd = F.stddev_pop("annual").over(w)
    return yearly.select(
        "states",
        "years",
        "annual",
        mean.alias("state_mean"),
        F.when(sd != 0, (F.col("annual") - mean) / sd).alias("z_score"),
    )


def rainfall_anomaly_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised annual rainfall anomaly per state-year."""
    return anomalies(land_rainfall(read_rainfall(spark, tables_dir)))


def coverage(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Per crop state: its crop years and how many have a rainfall value."""
    crop_years = crops.where(F.col("state").isNotNull()).select("state", "year").distinct()
    usable = (
        rainfall.where(F.col("annual").isNotNull())
        .select(F.col("states").alias("state"), F.col("years").alias("year"))
        .distinct()
        .withColumn("_covered", F.lit(True))
    )
    joined = crop_years.join(small_side(usable), ["state", "year"], "left")
    out = joined.groupBy("state").agg(
        F.count("year").alias("crop_years"),
        F.count_if(F.col("_covered") & F.col("year").isNotNull()).cast("bigint").alias("covered_years"),
    )
    return out.withColumn(
        "coverage",
        F.when(F.col("crop_years") != 0, F.col("covered_years") / F.col("crop_years")),
    )


def rainfall_coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each crop state, how many crop years have a usable rainfall value."""
    return coverage(
        land_crops(read_crop_lines(spark, tables_dir)), land_rainfall(read_rainfall(spark, tables_dir))
    )


def interpolate_gaps(rainfall: DataFrame) -> DataFrame:
    """Every year between a state's first and last reported value, with
    missing years filled by straight-line interpolation between the nearest
    reported years on each side."""
    values = state_year_rainfall(rainfall)
    spans = values.groupBy("states").agg(F.min("years").alias("lo"), F.max("years").alias("hi"))
    grid = spans.select("states", F.explode(F.sequence("lo", "hi")).alias("years"))
    joined = grid.join(values, ["states", "years"], "left")
    before = Window.partitionBy("states").orderBy("years").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("states").orderBy("years").rowsBetween(0, Window.unboundedFollowing)
    known_year = F.when(F.col("annual").isNotNull(), F.col("years"))
    y0 = F.last(known_year, ignorenulls=True).over(before)
    v0 = F.last("annual", ignorenulls=True).over(before)
    y1 = F.first(known_year, ignorenulls=True).over(after)
    v1 = F.first("annual", ignorenulls=True).over(after)
    framed = joined.select("states", "years", "annual", y0.alias("y0"), v0.alias("v0"), y1.alias("y1"), v1.alias("v1"))
    filled = F.col("annual").isNull()
    value = F.when(
        filled,
        F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("years") - F.col("y0")) / (F.col("y1") - F.col("y0")),
    ).otherwise(F.col("annual"))
    return framed.select("states", "years", value.alias("annual"), filled.alias("filled"))


def rainfall_gap_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-year rainfall with gaps filled by linear interpolation."""
    return interpolate_gaps(land_rainfall(read_rainfall(spark, tables_dir)))


_YEARLY = f"""(SELECT states, years, avg(annual) AS annual FROM ({RAINFALL_LANDING_SQL}) r
  WHERE annual IS NOT NULL GROUP BY states, years)"""

# DuckDB reference: standardised anomalies.
RAINFALL_ANOMALY_BY_STATE_SQL = f"""
SELECT states, years, annual, avg(annual) OVER (PARTITION BY states) AS state_mean,
  CASE WHEN stddev_pop(annual) OVER (PARTITION BY states) <> 0
       THEN (annual - avg(annual) OVER (PARTITION BY states)) / stddev_pop(annual) OVER (PARTITION BY states)
  END AS z_score
FROM {_YEARLY} y
"""

# DuckDB reference: rainfall coverage of crop years.
RAINFALL_COVERAGE_BY_STATE_SQL = f"""
WITH c AS (SELECT DISTINCT state, year FROM ({CROP_LANDING_SQL}) x WHERE state IS NOT NULL),
r AS (SELECT DISTINCT states, years FROM ({RAINFALL_LANDING_SQL}) y WHERE annual IS NOT NULL)
SELECT state, count(year) AS crop_years,
       count(*) FILTER (WHERE year IS NOT NULL AND r.states IS NOT NULL) AS covered_years,
       CASE WHEN count(year) <> 0 THEN
         (count(*) FILTER (WHERE year IS NOT NULL AND r.states IS NOT NULL))::DOUBLE / count(year) END AS coverage
FROM c LEFT JOIN r ON c.state = r.states AND c.year = r.years
GROUP BY state
"""

# DuckDB reference: interpolated rainfall series.
RAINFALL_GAP_INTERPOLATION_SQL = f"""
WITH v AS {_YEARLY},
g AS (SELECT states, unnest(range(min(years), max(years) + 1)) AS years FROM v GROUP BY states),
j AS (SELECT g.states, g.years, v.annual FROM g LEFT JOIN v USING (states, years)),
k AS (SELECT j.*,
  (SELECT max(years) FROM v WHERE v.states = j.states AND v.years <= j.years) AS y0,
  (SELECT min(years) FROM v WHERE v.states = j.states AND v.years >= j.years) AS y1 FROM j)
SELECT k.states, k.years,
  CASE WHEN k.annual IS NULL THEN a.annual + (b.annual - a.annual) * (k.years - k.y0) / (k.y1 - k.y0)
       ELSE k.annual END AS annual,
  k.annual IS NULL AS filled
FROM k LEFT JOIN v a ON a.states = k.states AND a.years = k.y0
LEFT JOIN v b ON b.states = k.states AND b.years = k.y1
"""
