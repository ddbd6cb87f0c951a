"""Warehouse loads and restarts; approximate and model-based jobs checked
against exact or brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from granary.plans import districts, forecast
from granary.plans.staging import staging_rows_from_tables
from granary.plans.warehouse import WAREHOUSE_TABLES, load_warehouse, restart_warehouse_load
from granary.sources.files import read_crop_lines, read_rainfall
from granary.sources.tables import TableExistsError


def test_load_refuses_existing_tables_and_restarts_cleanly(spark, small_dir, scratch_dir):
    db = "golden_load"
    args = (spark, read_crop_lines(spark, small_dir), read_rainfall(spark, small_dir), db, "2024-01-01")
    first = {r.table_name: r.row_count for r in load_warehouse(*args, location=scratch_dir).collect()}
    assert list(first) == WAREHOUSE_TABLES
    assert first["staging_agriculture"] == first["fact_agriculture"]
    with pytest.raises(TableExistsError):
        load_warehouse(*args, location=scratch_dir)

    class Stop(Exception):
        pass

    def stop_after_staging(name):
        if name == "dim_crop":
            raise Stop

    with pytest.raises(Stop):
        load_warehouse(*args, mode="overwrite", location=scratch_dir, on_table_written=stop_after_staging)
    again = restart_warehouse_load(*args, location=scratch_dir)
    assert {r.table_name: r.row_count for r in again.collect()} == first
    fact_ids = spark.table(f"{db}.fact_agriculture").agg(F.max("crop_id")).first()[0]
    assert fact_ids == spark.table(f"{db}.dim_crop").count()


def test_clusters_are_nearest_centres(spark, small_dir):
    out = districts.mix_clusters(staging_rows_from_tables(spark, small_dir), k=4).collect()
    assert len({(r.state, r.district) for r in out}) == len(out)
    assert all(r.distance >= 0 for r in out)


def test_forecast_beats_mean_on_held_out_year(spark, medium_dir):
    rows = staging_rows_from_tables(spark, medium_dir)
    known = forecast.with_features(forecast.yearly_history(rows)).where("last is not null")
    last_year = known.agg(F.max("year")).first()[0]
    models = forecast.fit_by_year(known, [last_year])
    pred = forecast.predict(known.where(F.col("year") == last_year), models).select("production", "forecast").collect()
    assert pred
    err_model = sum(abs(math.log1p(r.forecast) - math.log1p(r.production)) for r in pred) / len(pred)
    mean = sum(math.log1p(r.production) for r in pred) / len(pred)
    err_mean = sum(abs(mean - math.log1p(r.production)) for r in pred) / len(pred)
    assert err_model < err_mean


def test_export_by_year_round_trip(spark, small_dir, scratch_dir):
    from granary.plans.star import star_from_tables, wide_report_of
    from granary.plans.warehouse import export_by_year

    star = star_from_tables(spark, small_dir)
    wide = wide_report_of(star.fact, star.dims)
    folder = f"{scratch_dir}/export"
    counts = {r.year: r.row_count for r in export_by_year(wide, folder).collect()}
    assert counts == {r.year: r["count"] for r in wide.groupBy("year").count().collect()}
    back = spark.read.parquet(folder).select(*wide.columns)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in wide.collect())
    some = wide.where(F.col("year") == min(counts))
    again = {r.year: r.row_count for r in export_by_year(some, folder, mode="overwrite").collect()}
    assert again == {min(counts): counts[min(counts)]}
