"""Sums of doubles of all sizes, whatever order they meet in."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum
from granary.operators.reconcile import reconcile_totals

INF = float("inf")


@pytest.mark.parametrize(
    "values",
    [
        [4e-7], [4e-7] * 10, [1e23, 1.0, -1e23], [1e23, 4e-7], [0.1] * 10, [2.5, -2.5], [-0.75, 1e15], [1e27, 3.0], [None, 2.0],
        np.random.default_rng(3).lognormal(5, 9, 400).tolist(), (-np.random.default_rng(4).lognormal(0, 3, 400)).tolist(),
    ],
)
def test_sums_are_exact(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v double").repartition(3).agg(exact_sum("v")).first()[0]
    assert math.isclose(got, float(sum(Fraction(v) for v in values if v is not None)), rel_tol=1e-15, abs_tol=1e-17)


def test_sums_beyond_decimals(spark):
    def total(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0]

    assert total(INF, 1.0) == INF and total(-INF) == -INF and total(1e300, 1.0) == 1e300
    assert math.isnan(total(INF, -INF)) and math.isnan(total(float("nan"), 1.0))
    assert total(None) is None and total() is None


def test_totals_agree_on_values_of_all_sizes(spark):
    rows = spark.createDataFrame([(v,) for v in (INF, 1e23, 4e-7, 0.125)], "v double")
    assert reconcile_totals(rows, rows.orderBy(F.desc("v")), ["v"]).first()[1:] == (INF, INF, True)
    finite = rows.where("v < 1e30")
    assert not reconcile_totals(finite, finite.where("v > 1"), ["v"]).first().passed
    assert reconcile_totals(finite, finite.where("v > 4e-7"), ["v"]).first().passed  # rounds to nothing at six places


def test_totals_of_other_rows_with_the_same_sum_agree(spark):
    halves, one = (spark.createDataFrame([(v,) for v in x], "v double") for x in ([0.5, 0.5, -0.25, 0.25], [1.0]))
    assert reconcile_totals(halves, one, ["v"]).first().passed
