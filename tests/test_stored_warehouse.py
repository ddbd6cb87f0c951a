"""Changes to a stored warehouse: published together, repeatable, ids kept."""

from __future__ import annotations

import pytest
from compare import assert_same_bag, duckdb_frame, spark_frame
from pyspark.sql import functions as F

from granary.plans import history, warehouse
from granary.plans.star import wide_report


def same_rows(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_versions_equal_a_replay_of_all_reports(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        versions = history.observation_history(spark, folder)
        assert_same_bag(spark_frame(versions), duckdb_frame(folder, history.OBSERVATION_HISTORY_SQL))
    key = ["state", "district", "crop", "year", "season"]
    now = history.as_known_at(versions, "2030-01-01 00:00:00")
    assert now.groupBy(*key).count().where("count > 1").isEmpty() and now.count() > 0


def test_withdrawn_repeated_and_restated_observations(spark):
    # Made-up reports of one observation.
    line = "state string, district string, crop string, year string, season string, area double, production double, yield double, received_at timestamp"
    lines = spark.createDataFrame([], line)
    row = ("ASSAM", "Nagaon", "rice", "2001-02", "Kharif")
    nan = float("nan")

    def at(day, area):
        received = F.to_timestamp(F.lit(f"2001-01-{day:02d}"))
        return spark.createDataFrame([(*row, area, nan, None)], line.rsplit(",", 1)[0]).withColumn("received_at", received)

    for day, area in [(1, 5.0), (1, 4.0), (2, 5.0), (3, 6.0), (9, 6.0)]:
        lines = lines.unionByName(at(day, area))
    fix = at(5, None).withColumns({"correction_id": F.lit(1).cast("long"), "action": F.lit("delete")})
    fix = fix.unionByName(at(7, 6.0).withColumns({"correction_id": F.lit(2).cast("long"), "action": F.lit("upsert")}))
    got = history.observation_versions(lines, fix).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.area) for r in got] == [(1, 3, 5.0), (3, 5, 6.0), (7, None, 6.0)]
