"""Next-year production forecast per state and crop, and how well it does.

The forecast starts from the last reported total and predicts, in log space so
that crops of all sizes share one model, by what factor the next one differs:
from the change before, from how far the last total lies from the pair's own
mean, and from the last year's rainfall relative to the state's mean. Every
feature is known before the forecast year begins.

One least-squares model is fitted for each forecast year, on earlier years only.
Spark adds up the products that its equations consist of, by year; the driver
adds these few numbers over the years and solves five-by-five equations. Hence
testing the method on all past years costs no more than one forecast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum
from granary.plans.staging import staging_rows_from_tables

FEATURES = ["level", "one", "change", "distance", "rain"]
# Weight of the assumption that nothing changes, in observations.
PRIOR = 10.0

_PAIR = ["state", "crop"]


def _log(total: str) -> Column:
    return F.log1p(F.least(F.greatest(F.col(total), F.lit(0.0)), F.lit(1e300)))


def yearly_history(staging: DataFrame) -> DataFrame:
    """Production per (state, crop, year) with the state's rainfall that year
    relative to its mean up to then."""
    prod = staging.groupBy(*_PAIR, "year").agg(exact_sum("production").alias("production"))
    rain = staging.groupBy("state", "year").agg(F.avg("annual_rainfall").alias("fallen"))
    so_far = F.avg("fallen").over(Window.partitionBy("state").orderBy("year"))
    rain = rain.select("state", "year", F.when(so_far != 0, F.col("fallen") / so_far).otherwise(F.lit(1.0)).alias("rainfall"))
    return prod.join(rain, ["state", "year"])


def with_features(history: DataFrame) -> DataFrame:
    """What was known before each reported year: the pair's last total as
    ``last`` and the model's features, all null in its first year."""
    order = Window.partitionBy(*_PAIR).orderBy("year")
    known = history.withColumn("log", _log("production")).withColumns(
        {
            "last": F.lag("production").over(order),
            "level": F.lag("log").over(order),
            "before": F.lag("log", 2).over(order),
            "mean": F.avg("log").over(order.rowsBetween(Window.unboundedPreceding, -1)),
            "rain": F.lag("rainfall").over(order) - 1,
        }
    )
    return known.withColumns(
        {
            "one": F.lit(1.0),
            "change": F.col("level") - F.coalesce("before", "level"),
            "distance": F.col("level") - F.col("mean"),
            "level": F.col("level") / 10,
            "factor": F.col("log") - F.col("level"),
        }
    ).drop("before", "mean")


def fit_by_year(rows: DataFrame, years: list[int]) -> DataFrame:
    """``year`` and the model's weights ``w`` for each of ``years``, fitted on the
    reported totals of earlier years."""
    reported = rows.where("last is not null and factor is not null")
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in FEATURES for b in [*FEATURES, "factor"]]
    sums = {r.year: np.array(r[1:], dtype=float) for r in reported.groupBy("year").agg(*products).collect()}
    size, weights = len(FEATURES), []
    for year in years:
        total = sum((s for y, s in sums.items() if y < year), np.zeros(size * (size + 1))).reshape(size, size + 1)
        solved = np.linalg.solve(total[:, :size] + PRIOR * np.eye(size), total[:, size])
        weights.append((year, solved.tolist()))
    return rows.sparkSession.createDataFrame(weights, "year int, w array<double>")


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with ``forecast``, from the model of their year."""
    factor = sum((F.col("w")[i] * F.col(f) for i, f in enumerate(FEATURES)), F.lit(0.0))
    total = F.greatest(F.expm1(_log("last") + factor), F.lit(0.0))
    return rows.join(F.broadcast(models), "year").withColumn("forecast", total).drop("w")


def forecast(staging: DataFrame) -> DataFrame:
    """One row per (state, crop): its last reported production and the forecast
    for the year after the latest crop year of the whole history."""
    history = yearly_history(staging)
    last_year = history.agg(F.max("year")).first()[0]
    coming = 0 if last_year is None else last_year + 1
    asked = history.select(*_PAIR).distinct().select(
        *_PAIR, F.lit(coming).alias("year"), F.lit(None).cast("double").alias("production"), F.lit(None).cast("double").alias("rainfall")
    )
    rows = with_features(history.unionByName(asked))
    predicted = predict(rows.where(F.col("year") == coming), fit_by_year(rows, [coming]))
    return predicted.select(
        *_PAIR,
        F.col("year").alias("forecast_year"),
        F.col("last").alias("last_production"),
        F.col("forecast").alias("forecast_production"),
    )


def relative_error(predicted: str | Column, actual: str | Column) -> Column:
    """Distance of two values relative to their sizes, from 0 to 1."""
    p, a = (F.col(x) if isinstance(x, str) else x for x in (predicted, actual))
    size = F.abs(p) + F.abs(a)
    return F.when(size == 0, F.lit(0.0)).otherwise(F.abs(p - a) / size)


def backtest(staging: DataFrame) -> DataFrame:
    """Mean errors per state when each past total is forecast from the years
    before it, and when the last total is simply repeated."""
    rows = with_features(yearly_history(staging)).where("last is not null")
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    return (
        predict(rows, fit_by_year(rows, years))
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("tested_count"),
            F.avg(relative_error("last", "production")).alias("naive_error"),
            F.avg(relative_error("forecast", "production")).alias("forecast_error"),
        )
    )


def production_forecast_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's production per state and crop from past production and rainfall."""
    return forecast(staging_rows_from_tables(spark, tables_dir))


def production_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the forecast in each state, next to repeating the
    last total."""
    return backtest(staging_rows_from_tables(spark, tables_dir))
