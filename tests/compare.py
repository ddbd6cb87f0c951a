"""Bag comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb
import pandas as pd

INPUT_TABLES = ["crop_production", "crop_corrections", "rainfall_annual"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, float(v), "")
        return (2, 0.0, repr(v))

    return tuple(one(v) for v in row)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    # pandas shows a null double as NaN, so null and NaN compare alike.
    def one(v):
        if v is None or v is pd.NaT or v is pd.NA:
            return None
        return _norm(v)

    return [tuple(one(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]


def assert_same_bag(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    rel: float = 1e-9,
    ordered: bool = False,
    columns: Sequence[str] | None = None,
):
    if columns is not None:
        assert list(actual.columns) == list(columns), f"{list(actual.columns)} != {list(columns)}"
    assert len(actual.columns) == len(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), f"row {i}: {ra} != {re_}"
            elif isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                assert math.isclose(float(va), float(ve), rel_tol=rel), f"row {i}: {ra} != {re_}"
            else:
                assert va == ve, f"row {i}: {ra} != {re_}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
