"""Audit columns of dimension members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["load_date", "tgt_created_date", "tgt_modified_date"]


def run_date(as_of: str | dt.date | None = None):
    """The run date as a date column: ``as_of`` when given, else today.

    One date per run keeps all members and tables of a load consistent.
    """
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def stamp_audit(df: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Append load, created and modified dates, all equal to the run date."""
    d = run_date(as_of)
    return df.withColumns({c: d for c in AUDIT_COLUMNS})
