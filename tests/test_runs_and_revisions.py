"""Current observations, revisions, payouts, comparison of runs and rollback."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.plans import checks, history, revisions
from granary.plans.star import stored_star
from granary.sources.files import read_corrections, read_crop_lines, read_rainfall


def test_current_observations_pass_all_checks_and_equal_the_history(spark, small_dir):
    staging = history.current_observation_load(spark, small_dir)
    assert checks.run_checks(stored_star(spark, history.CURRENT_DATABASE)).where("not passed").isEmpty()
    versions = history.observation_versions(read_crop_lines(spark, small_dir), read_corrections(spark, small_dir))
    columns = [*history.OBSERVATION_KEY, *history.VERSIONED]
    assert staging.select(*columns).exceptAll(versions.where("valid_to is null").select(*columns)).isEmpty()
    lines, rain = read_crop_lines(spark, small_dir), read_rainfall(spark, small_dir)
    twice = history.current_observations(lines.union(lines), read_corrections(spark, small_dir), rain.union(rain))
    assert twice.count() == staging.count()


def test_estimates_beat_known_totals_and_know_no_later_report(spark, medium_dir):
    triangle = revisions.production_revision_triangle(spark, medium_dir)
    rows = revisions.estimate_late_production(triangle)
    last = triangle.agg(F.max("as_of_year")).first()[0]

    def error(column):
        off = F.abs(F.col(column) - F.col("latest_production"))
        return F.avg(F.coalesce(F.try_divide(off, F.abs(column) + F.abs("latest_production")), F.lit(0.0)))

    tested = rows.where(f"as_of_year = year + 1 and as_of_year < {last}")
    own, known = tested.agg(error("estimated_production"), error("known_production")).first()
    assert own <= known
    assert rows.count() == triangle.count()
    earlier = revisions.estimate_late_production(triangle.where("as_of_year <= 2010"))
    columns = ["crop", "year", "as_of_year", "known_production", "estimated_production"]
    assert earlier.select(*columns).exceptAll(rows.select(*columns)).isEmpty()
