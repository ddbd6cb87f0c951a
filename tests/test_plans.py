"""Plan shape: built-in expressions only, pushed-down filters, pruned scans,
and no single-partition exchange of staging rows in the id operator."""

from __future__ import annotations

import re

from granary.operators.ids import assign_ids
from granary.plans.reports import season_crop_ranking
from granary.plans.staging import STAGING_ORDER, staging_rows_from_tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_and_prune_columns(spark, small_dir):
    plan = plan_of(season_crop_ranking(spark, small_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scans = re.findall(r"FileScan parquet \[([^]]*)\]", plan)
    crops = next(columns for columns in scans if "district" in columns)
    assert "production#" in crops
    assert "source_file" not in crops and "received_at" not in crops


def test_rainfall_join_is_broadcast(spark, small_dir):
    plan = plan_of(staging_rows_from_tables(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_distributed_ids_avoid_single_partition(spark, small_dir):
    rows = staging_rows_from_tables(spark, small_dir)
    out = assign_ids(rows, "agri_id", STAGING_ORDER, single_task_limit=None)
    lines = plan_of(out).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # Only the per-partition row counts (one row per partition) meet in one task.
    for i in singles:
        assert "count(1)" in lines[i + 1], lines[i + 1]


def test_dimensions_alone_match_the_full_star(spark, odd_dir):
    """Dimensions built without numbering staging equal those of a full load."""
    from granary.plans.star import dimensions_from_tables, star_from_tables

    as_of = "2024-01-01"
    full = star_from_tables(spark, odd_dir, as_of).dims
    alone = dimensions_from_tables(spark, odd_dir, as_of)
    assert set(full) == set(alone)
    for name, dim in full.items():
        assert dim.columns == alone[name].columns
        assert sorted(dim.collect()) == sorted(alone[name].collect()), name
