"""Column expressions for the text columns of crop and rainfall files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: str | Column) -> Column:
    """Title-case a string: the first character and every character after a
    space become upper case, the others lower case. Nothing is trimmed, so
    ``"Kharif  "`` keeps its trailing spaces and ``"cotton(LINT)"`` becomes
    ``"Cotton(lint)"``. Null stays null. Runs JVM-side (``initcap``)."""
    return F.initcap(F.col(col) if isinstance(col, str) else col)


def start_year(col: str | Column) -> Column:
    """Crop year of a label such as ``2001-02``: its first four characters
    read as an integer, surrounding spaces ignored, null when those characters
    are not an integer. ``' 2001-02'`` gives 200 and ``'NA'`` gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 4).try_cast("int")


def title_case_columns(df, cols):
    """Title-case several columns in one projection."""
    return df.withColumns({c: title_case(c) for c in cols})
