"""Source and staging layers.

The source layer pairs landed crop lines with rainfall rows on state and
year, uncleaned. Staging keeps the crop measures and the rainfall side's keys,
drops incomplete rows, title-cases the text and numbers the rows 1..N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.text import title_case_columns
from granary.operators.columns import drop_incomplete, null_profile
from granary.operators.ids import assign_ids
from granary.operators.joins import enrich
from granary.plans.duckdb_sql import title_case_sql
from granary.plans.landing import (
    CROP_LANDING_SQL,
    RAINFALL_LANDING_SQL,
    land_crops,
    land_rainfall,
)
from granary.sources.files import read_crop_lines, read_rainfall
from granary.sources.schemas import STAGING_ORDER
from granary.sources.tables import store_table

# Source columns carried into staging, with their staging names, in the
# order the null profiles report them.
STAGING_SELECTION = {
    "district": "district",
    "crop": "crop",
    "season": "season",
    "area": "area",
    "area_units": "area_units",
    "production": "production",
    "production_units": "production_units",
    "yield": "yield",
    "states": "state",
    "years": "year",
    "annual": "annual_rainfall",
}

TITLE_CASED = ["state", "district", "crop", "season", "area_units", "production_units"]

# Crop-side keys meet the rainfall side's names.
SOURCE_JOIN_KEYS = {"state": "states", "year": "years"}


def build_source(crops: DataFrame, rainfall: DataFrame, validate: bool = False) -> DataFrame:
    """Pair landed crop lines with landed rainfall rows on state and year.

    Exact equality (case and spaces count); unmatched crop lines are lost and
    a line meeting k rainfall rows appears k times. ``validate=True`` refuses
    a rainfall series that repeats a state-year. The rainfall series is small
    and fixed in size, so it is broadcast after its size is checked.
    """
    return enrich(crops, rainfall, SOURCE_JOIN_KEYS, validate=validate)


def select_staging_columns(source: DataFrame) -> DataFrame:
    """Staging's eleven columns of the source, renamed, before any cleaning."""
    return source.select(*[F.col(s).alias(t) for s, t in STAGING_SELECTION.items()])


def clean_staging(source: DataFrame) -> DataFrame:
    """Staging rows without ids: selected, complete, title-cased.

    Rows with a null or NaN in any of the eleven columns go; repeated rows
    stay. Columns come in staging order (without ``agri_id``).
    """
    rows = drop_incomplete(select_staging_columns(source))
    return title_case_columns(rows, TITLE_CASED).select(*STAGING_ORDER)


def number_staging(rows: DataFrame, start: int = 1, stable_input: bool = False) -> DataFrame:
    """Add ``agri_id`` 1..N in staging order (code-point order for strings).

    ``stable_input`` marks rows computed by a deterministic plan over stored
    files, which the id operator then reads directly instead of copying.
    """
    return assign_ids(rows, "agri_id", STAGING_ORDER, start=start, stable_input=stable_input)


def build_staging(source: DataFrame) -> DataFrame:
    """The staging table: cleaned source rows numbered 1..N."""
    return number_staging(clean_staging(source))


def source_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source layer built from the delivered crop lines and rainfall."""
    return build_source(
        land_crops(read_crop_lines(spark, tables_dir)),
        land_rainfall(read_rainfall(spark, tables_dir)),
    )


def staging_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging's bag of rows (no ids) built from the delivered inputs.

    Reports that do not need ``agri_id`` start here and skip the numbering sort.
    """
    return clean_staging(source_from_tables(spark, tables_dir))


def staging_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered staging table built from the delivered inputs."""
    return number_staging(staging_rows_from_tables(spark, tables_dir))


def source_join_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The uncleaned source layer: landed crop lines with their rainfall rows,
    stored as ``temp_source`` and copied to ``source_agriculture``."""
    joined = store_table(source_from_tables(spark, tables_dir), "temp_source", mode=mode)
    return store_table(joined, "source_agriculture", mode=mode)


def staging_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The staging table with gap-free ``agri_id``, stored as
    ``staging_agriculture``; ``staging_null_counts`` reports nulls per column
    before and after incomplete rows are dropped."""
    source = source_from_tables(spark, tables_dir)
    staging = store_table(build_staging(source), "staging_agriculture", mode=mode)
    before = null_profile(select_staging_columns(source)).withColumn("moment", F.lit("before the drop"))
    after = null_profile(staging, list(STAGING_SELECTION.values())).withColumn("moment", F.lit("after the drop"))
    store_table(before.unionByName(after), "staging_null_counts", mode=mode)
    return staging


def source_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of staging's eleven columns in the source, before the drop."""
    return null_profile(select_staging_columns(source_from_tables(spark, tables_dir)))


def staging_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per staging column after the drop; all zero on a good load."""
    rows = staging_rows_from_tables(spark, tables_dir)
    return null_profile(rows, list(STAGING_SELECTION.values()))


# DuckDB reference: the source layer.
SOURCE_SQL = f"""
SELECT c.*, r.* FROM ({CROP_LANDING_SQL}) c JOIN ({RAINFALL_LANDING_SQL}) r
  ON c.state = r.states AND c.year = r.years
"""

# DuckDB reference: staging rows without ids.
STAGING_ROWS_SQL = f"""
SELECT {title_case_sql('states')} AS state, {title_case_sql('district')} AS district,
       {title_case_sql('crop')} AS crop, years AS year, {title_case_sql('season')} AS season,
       {title_case_sql('area_units')} AS area_units,
       {title_case_sql('production_units')} AS production_units,
       area, production, yield, annual AS annual_rainfall
FROM ({SOURCE_SQL}) s
WHERE district IS NOT NULL AND crop IS NOT NULL AND season IS NOT NULL AND area IS NOT NULL
  AND area_units IS NOT NULL AND production IS NOT NULL AND production_units IS NOT NULL
  AND yield IS NOT NULL AND states IS NOT NULL AND years IS NOT NULL AND annual IS NOT NULL
  AND NOT isnan(area) AND NOT isnan(production) AND NOT isnan(yield) AND NOT isnan(annual)
"""

# DuckDB reference: the numbered staging table.
STAGING_SQL = f"""
SELECT row_number() OVER (ORDER BY {', '.join(STAGING_ORDER)})::BIGINT AS agri_id, *
FROM ({STAGING_ROWS_SQL}) t
"""

# DuckDB reference: null counts in the source before the drop.
SOURCE_NULL_PROFILE_SQL = f"""
SELECT {', '.join(f'count(*) FILTER (WHERE {s} IS NULL) AS {t}' for s, t in STAGING_SELECTION.items())}
FROM ({SOURCE_SQL}) s
"""

# DuckDB reference: null counts in staging after the drop.
STAGING_NULL_PROFILE_SQL = f"""
SELECT {', '.join(f'count(*) FILTER (WHERE {t} IS NULL) AS {t}' for t in STAGING_SELECTION.values())}
FROM ({STAGING_ROWS_SQL}) s
"""
