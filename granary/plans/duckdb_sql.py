"""Helpers that spell the warehouse's column rules in DuckDB SQL.

The reference queries beside each job are written for DuckDB over views named
like the input tables, so that tests can compare a job with an independent
engine. DuckDB has no ``initcap``; the expression below splits on single
spaces, so runs of spaces and trailing spaces survive as in Spark.
"""

from __future__ import annotations


def title_case_sql(x: str) -> str:
    """DuckDB expression title-casing ``x`` like Spark's ``initcap``."""
    return (
        f"array_to_string(list_transform(string_split({x}, ' '), "
        f"lambda w: upper(w[1]) || lower(w[2:])), ' ')"
    )


def start_year_sql(x: str) -> str:
    """DuckDB expression for the crop year of a label."""
    return f"TRY_CAST(trim(substr({x}, 1, 4)) AS INTEGER)"


def exact_sum_sql(x: str, scale: int = 6) -> str:
    """DuckDB exact sum of a double, rounded once to double."""
    return f"CAST(sum(CAST({x} AS DECIMAL(28,{scale}))) AS DOUBLE)"
