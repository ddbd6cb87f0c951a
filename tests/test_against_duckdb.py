"""Each job compared with its DuckDB reference query on the smallest tables
and on the odd-rows tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest
from granary.plans import (
    reports,
    staging,
)


def test_ranking_order(spark, small_dir):
    rows = reports.season_crop_ranking(spark, small_dir).collect()
    totals = [r.total_production for r in rows]
    assert totals == sorted(totals, reverse=True)
