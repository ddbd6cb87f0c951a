"""Forecasts and predictions: better than simple ones, and blind to the future."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from granary.plans import forecast, yields
from granary.plans.staging import staging_from_tables


def test_forecast_beats_repeating_the_last_total(spark, medium_dir):
    rows = forecast.production_forecast_backtest(spark, medium_dir).collect()
    tested = sum(r.tested_count for r in rows)
    staging = staging_from_tables(spark, medium_dir)
    totals = staging.select("state", "crop", "year").distinct().groupBy("state", "crop").count()
    assert tested == totals.agg(F.sum(F.col("count") - 1)).first()[0]
    naive, own = (sum(r[c] * r.tested_count for r in rows) / tested for c in ("naive_error", "forecast_error"))
    assert own < 0.95 * naive


def test_forecasts_know_no_later_year(spark, small_dir):
    staging = staging_from_tables(spark, small_dir)
    changed = staging.withColumn("production", F.when(F.col("year") >= 2010, 7.0).otherwise(F.col("production")))

    def forecasts(rows):
        known = forecast.with_features(forecast.yearly_history(rows)).where("last is not null")
        models = forecast.fit_by_year(known, list(range(1997, 2021)))
        return {(r.state, r.crop, r.year): r.forecast for r in forecast.predict(known, models).collect()}

    before, after = forecasts(staging), forecasts(changed)
    assert all(math.isclose(before[k], after[k], rel_tol=1e-6) for k in before if k[2] <= 2010)
    assert any(not math.isclose(before[k], after[k], rel_tol=1e-3) for k in before if k[2] > 2010)
    coming = forecast.forecast(staging)
    assert coming.count() == staging.select("state", "crop").distinct().count()
    assert coming.where("forecast_production is null or isnan(forecast_production)").isEmpty()


def test_yields_of_unseen_years(spark, small_dir):
    staging = staging_from_tables(spark, small_dir)
    rows = yields.predict_yields(staging)
    seen = staging.where("year % 5 != 0").groupBy("crop").agg(F.avg("yield").alias("mean"))
    assert rows.count() == staging.where("year % 5 = 0").join(seen, "crop").count()
    errors = [F.avg(forecast.relative_error(c, "yield")) for c in ("mean", "predicted_yield")]
    simple, own = rows.join(seen, "crop").agg(*errors).first()
    assert own < simple
    hidden = F.when(F.col("year") % 5 == 0, F.lit(1e9)).otherwise(F.col("yield"))
    other = yields.predict_yields(staging.withColumn("yield", hidden))
    pairs = rows.join(other.select("agri_id", F.col("predicted_yield").alias("again")), "agri_id")
    assert pairs.count() == rows.count()
    assert pairs.where(F.abs(F.col("again") - F.col("predicted_yield")) > 1e-6 * (1 + F.col("again"))).isEmpty()


def test_predictions_on_empty_staging(spark, small_dir):
    empty = staging_from_tables(spark, small_dir).where("false")
    assert forecast.forecast(empty).isEmpty() and forecast.backtest(empty).isEmpty() and yields.predict_yields(empty).isEmpty()


def test_rows_meet_the_means_of_their_categories_only_once(spark, monkeypatch, capsys):
    monkeypatch.setattr(yields, "small_side", lambda df: df)
    rows = spark.range(40).selectExpr(
        "id", "concat('c', id % 2) AS crop", "'Ha' AS area_units", "'T' AS production_units", "concat('s', id % 3) AS season",
        "concat('p', id % 4) AS state", "concat('d', id % 8) AS district", "if(id % 5 = 0, null, cast(id AS double)) AS target",
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = yields.encode_categories(rows)
        encoded.explain()
        assert "Join" not in capsys.readouterr().out
        got = {r.id: r for r in encoded.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    known = [i for i in range(40) if i % 5]
    mean = sum(known) / len(known)
    for i in range(40):
        others = [k for k in known if k % 2 == i % 2 and k != i]
        assert abs(got[i].by_crop - (sum(others) + yields.DRAW * mean) / (len(others) + yields.DRAW)) < 1e-9
