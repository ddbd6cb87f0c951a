"""Stored layers, time zones of incremental loads, and arrival windows over
files that come in any order."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from granary.operators.reconcile import self_compare_mismatches
from granary.plans import landing, quality, staging, star
from granary.plans.warehouse import WAREHOUSE_TABLES, load_warehouse
from granary.sources.files import read_crop_lines, read_rainfall
from granary.sources.tables import (
    LAYER_DATABASE,
    TableExistsError,
    TablePublisher,
    database_location,
    latest_snapshot,
    write_table,
)
from granary.streaming import crop_stream


@pytest.mark.parametrize(
    ("job", "table"),
    [(landing.crop_file_landing, "temp_agriculture"), (staging.source_join_load, "source_agriculture"),
     (staging.staging_load, "staging_agriculture"), (star.dim_crop_load, "dim_crop"), (star.fact_load, "fact_agriculture")],
)
def test_layers_are_stored_and_refuse_a_second_run(spark, small_dir, job, table):
    rows = job(spark, small_dir).count()
    assert spark.table(f"{LAYER_DATABASE}.{table}").count() == rows > 0
    with pytest.raises(TableExistsError):
        job(spark, small_dir, mode="errorifexists")


def test_quarantined_and_valid_lines_add_up(spark, odd_dir):
    lines = landing.crop_line_quarantine(spark, odd_dir).count()
    parts = [spark.table(f"{LAYER_DATABASE}.{t}").count() for t in ("quarantined_crop_lines", "valid_crop_lines")]
    assert sum(parts) == lines == read_crop_lines(spark, odd_dir).count() and parts[0] > 0
    lost = quality.crop_rows_without_rainfall(spark, odd_dir).count()
    assert spark.table(f"{LAYER_DATABASE}.crop_rows_without_rainfall").count() == lost


def test_overwriting_managed_tables_keeps_the_new_rows(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS managed_load")
    for name in ("dim_crop", "temp_agriculture"):
        write_table(spark.range(3), f"managed_load.{name}", mode="overwrite")
    lines, rain = read_crop_lines(spark, small_dir), read_rainfall(spark, small_dir)
    counts = {r.table_name: r.row_count for r in load_warehouse(spark, lines, rain, "managed_load", mode="overwrite").collect()}
    assert list(counts) == WAREHOUSE_TABLES
    assert counts["temp_agriculture"] == lines.count()


def test_arrival_windows_lose_no_line_of_late_files(spark, small_dir, scratch_dir):
    lines = read_crop_lines(spark, small_dir)
    lines.repartition(8).write.parquet(f"{scratch_dir}/files")
    stream = crop_stream.crop_line_stream(spark, f"{scratch_dir}/files", files_per_trigger=2)
    crop_stream.arrival_windows_stream(stream, f"{scratch_dir}/windows", f"{scratch_dir}/checkpoint")
    every = crop_stream.read_complete_windows(spark, f"{scratch_dir}/windows", input_ended=True)
    assert every.agg(F.sum("line_count")).first()[0] == lines.count()
    assert crop_stream.read_complete_windows(spark, f"{scratch_dir}/windows").count() == every.count() - 1


def test_self_comparison_counts_rows_of_a_repeated_id(spark):
    dim = spark.createDataFrame([(1, "Hectare"), (1, "Acre"), (2, "Hectare")], "units_id long, area_units string")
    fact = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3, "units_id long")
    assert self_compare_mismatches(dim, fact, "units_id", "area_units").first()[0] == 10


def test_publishing_leaves_what_another_run_is_writing(spark):
    root = database_location(spark, "side_by_side")
    unfinished = Path(root.removeprefix("file:"), "_manifests", "_temporary", "0", "part-0.json")
    unfinished.parent.mkdir(parents=True)
    unfinished.write_text("{}")
    for n in (1, 2):
        publisher = TablePublisher(spark, "side_by_side")
        publisher.stage(f"t{n}", spark.range(n))
        publisher.publish()
    assert unfinished.exists()
    snapshot = latest_snapshot(spark, "side_by_side")
    assert snapshot.version == 2 and set(snapshot.tables) == {"t1", "t2"}
