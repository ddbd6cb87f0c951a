"""How reported production grows as late lines and corrections arrive.

The triangle shows, for each crop and crop year, what was known at the end of
every calendar year. From it follows how much totals of a given age have grown
since, and so what a recent, still incomplete total may come to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum_parts, merge_parts, sum_of_parts
from granary.operators.joins import small_side
from granary.plans.duckdb_sql import exact_sum_sql
from granary.plans.history import OBSERVATION_HISTORY_SQL, observation_history
from granary.sources.session import materialize

LARGEST_DOUBLE = 1.7976931348623157e308


def utc_year(moment: str) -> Column:
    """The calendar year of a timestamp in UTC, whatever the session's zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int")))


def revision_triangle(versions: DataFrame) -> DataFrame:
    """``crop, year, as_of_year`` with the observations known at the end of that
    calendar year, their production, and its share of the latest total.

    Versions are added up by the years in which they start and end before they
    are spread over the years between, so that only small sums are repeated.
    """
    spans = versions.groupBy("crop", "year", utc_year("valid_from").alias("start"), utc_year("valid_to").alias("end")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum_parts(F.when(~F.isnan("production"), F.col("production"))).alias("parts"),
    )
    spans = materialize(spans, "version-spans")
    last = spans.agg(F.max(F.greatest("start", "end"))).first()[0]
    if last is None:
        last = 0
    known = F.col("end").isNull() | (F.col("end") > F.col("as_of_year"))
    totals = (
        spans.withColumn("as_of_year", F.explode(F.sequence("start", F.lit(last))))
        .groupBy("crop", "year", "as_of_year")
        .agg(
            F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("observation_count"),
            merge_parts(F.when(known, F.col("parts"))).alias("parts"),
        )
        .withColumn("total_production", F.coalesce(sum_of_parts("parts"), F.lit(0.0)))
    )
    latest = F.max_by("total_production", "as_of_year").over(Window.partitionBy("crop", "year"))
    share = F.try_divide("total_production", latest).alias("share_of_latest")
    return totals.select("crop", "year", "as_of_year", "observation_count", "total_production", share)


def production_revision_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crop year's production as known at the end of every calendar year."""
    return revision_triangle(observation_history(spark, tables_dir))


def estimate_late_production(triangle: DataFrame) -> DataFrame:
    """What each total of ``triangle`` will come to once late reports are in.

    A total of some age (calendar years since its crop year) is multiplied by
    the median growth that older totals had from that age until the same
    ``as_of_year``. Half of all totals grow less than the median and half more,
    so crops without late lines aren't overestimated for the sake of a few that
    have many. Nothing reported later takes part. Without older totals, the
    known one stands.
    """
    triangle = materialize(triangle, "revisions")
    earlier = triangle.where("total_production > 0").select(
        "crop", "year", (F.col("as_of_year") - F.col("year")).alias("age"), F.col("total_production").alias("then")
    )
    # One row per calendar year and total: a crop year meets itself a few dozen times.
    growth = (
        triangle.join(earlier, ["crop", "year"])
        .where("as_of_year - year > age and total_production > 0")
        .groupBy("as_of_year", "age")
        .agg(F.median(F.log("total_production") - F.log("then")).alias("growth"))
    )
    estimate = F.col("total_production") * F.exp(F.when(~F.isnan("growth"), F.col("growth")))
    finite = F.greatest(F.least(F.coalesce(estimate, "total_production"), F.lit(LARGEST_DOUBLE)), F.lit(-LARGEST_DOUBLE))
    newest = F.max_by("total_production", "as_of_year").over(Window.partitionBy("crop", "year"))
    return (
        triangle.withColumns({"age": F.col("as_of_year") - F.col("year"), "latest_production": newest})
        .join(small_side(growth), ["as_of_year", "age"], "left")
        .select(
            "crop", "year", "as_of_year", F.col("total_production").alias("known_production"),
            finite.alias("estimated_production"), "latest_production",
        )
    )


def late_production_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated final production of every crop year, as of every calendar year."""
    return estimate_late_production(production_revision_triangle(spark, tables_dir))


# DuckDB reference: the triangle of known production.
PRODUCTION_REVISION_TRIANGLE_SQL = f"""
WITH v AS ({OBSERVATION_HISTORY_SQL}),
s AS (SELECT crop, year, year(valid_from) AS first, year(valid_to) AS until, production FROM v),
last AS (SELECT max(greatest(first, coalesce(until, first))) AS y FROM s),
k AS (SELECT crop, year, unnest(range(min(first), (SELECT y FROM last) + 1))::INTEGER AS as_of_year FROM s GROUP BY crop, year),
t AS (SELECT k.crop, k.year, as_of_year, count(s.crop) AS observation_count,
        coalesce({exact_sum_sql('CASE WHEN NOT isnan(production) THEN production END')}, 0) AS total_production
      FROM k LEFT JOIN s ON s.crop = k.crop AND s.year = k.year AND first <= as_of_year
        AND (until IS NULL OR until > as_of_year)
      GROUP BY k.crop, k.year, as_of_year)
SELECT *, total_production / nullif(max_by(total_production, as_of_year) OVER (PARTITION BY crop, year), 0) AS share_of_latest
FROM t
"""
