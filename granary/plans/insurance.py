"""Area-yield insurance: payouts where a yield falls far below a unit's record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum
from granary.plans.duckdb_sql import exact_sum_sql
from granary.plans.staging import STAGING_ROWS_SQL, staging_rows_from_tables

INSURED_UNIT = ["state", "district", "crop", "season"]
# The record: the best years among those before.
RECORD_YEARS = 7
BEST_YEARS = 5
COVERED_SHARE = 0.8


def insurance_payouts(staging: DataFrame) -> DataFrame:
    """``area_yield``, ``threshold_yield`` and ``payout_share`` of each insured
    unit and year with at least five of the seven years before it.

    Rows are added up to one per unit and year before any window, so a unit
    reported in many rows costs no more than another.
    """
    yearly = (
        staging.where("area > 0")
        .groupBy(*INSURED_UNIT, "year")
        .agg(F.try_divide(exact_sum("production"), exact_sum("area")).alias("area_yield"))
    )
    before = Window.partitionBy(*INSURED_UNIT).orderBy("year").rangeBetween(-RECORD_YEARS, -1)
    best = F.slice(F.sort_array("record", asc=False), 1, BEST_YEARS)
    mean = F.aggregate(best, F.lit(0.0), lambda total, x: total + x) / BEST_YEARS
    lost = (F.col("threshold_yield") > 0) & (F.col("area_yield") < F.col("threshold_yield"))
    share = F.when(lost, F.try_divide(F.col("threshold_yield") - F.col("area_yield"), "threshold_yield"))
    return (
        yearly.withColumn("record", F.collect_list("area_yield").over(before))
        .where(F.size("record") >= BEST_YEARS)
        .withColumn("threshold_yield", mean * COVERED_SHARE)
        .select(*INSURED_UNIT, "year", "area_yield", "threshold_yield", F.coalesce(share, F.lit(0.0)).alias("payout_share"))
    )


def yield_insurance_payout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insurance payouts for all staged yields."""
    return insurance_payouts(staging_rows_from_tables(spark, tables_dir))


_UNIT = ", ".join(INSURED_UNIT)

# DuckDB reference: payouts per insured unit and year.
YIELD_INSURANCE_PAYOUT_SQL = f"""
WITH y AS (SELECT {_UNIT}, year, {exact_sum_sql('production')} / {exact_sum_sql('area')} AS area_yield
  FROM ({STAGING_ROWS_SQL}) s WHERE area > 0 GROUP BY {_UNIT}, year),
r AS (SELECT *, list(area_yield) OVER (PARTITION BY {_UNIT} ORDER BY year RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS record
  FROM y),
t AS (SELECT *, 0.8 * list_avg(list_reverse_sort(record)[1:5]) AS threshold_yield FROM r WHERE len(record) >= 5)
SELECT {_UNIT}, year, area_yield, threshold_yield,
  CASE WHEN threshold_yield > 0 AND area_yield < threshold_yield
    THEN (threshold_yield - area_yield) / threshold_yield ELSE 0 END::DOUBLE AS payout_share
FROM t
"""
