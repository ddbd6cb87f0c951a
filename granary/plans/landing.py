"""Landing: delivered crop lines and rainfall rows, lightly normalised.

Landing keeps every delivered line (repeats included) so that later layers can
be rebuilt and every dropped line accounted for. The crop year is parsed from
its label and the state title-cased so that it can meet the rainfall series;
nothing else changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.text import start_year, title_case
from granary.plans.duckdb_sql import start_year_sql, title_case_sql
from granary.sources.files import read_crop_lines, read_rainfall
from granary.sources.schemas import CROP_FILE_COLUMNS
from granary.sources.tables import store_table

LANDED_CROP_COLUMNS = CROP_FILE_COLUMNS + ["source_file", "received_at"]


def land_crops(raw: DataFrame) -> DataFrame:
    """Parse the crop year to an integer and title-case the state."""
    return raw.withColumns({"state": title_case("state"), "year": start_year("year")})


def land_rainfall(raw: DataFrame) -> DataFrame:
    """Title-case the rainfall state names; years and values pass through."""
    return raw.select(title_case("states").alias("states"), "years", "annual")


def quarantine_reason(lines: DataFrame) -> DataFrame:
    """Tag each delivered crop line with the first reason it cannot load.

    ``missing_value``: a crop-file column is null, or a measure is NaN;
    ``bad_year``: the parsed crop year is null or before 1900;
    ``negative_measure``: area, production or yield below zero;
    null: the line is valid. Columns pass through unchanged.
    """
    measures = ["area", "production", "yield"]
    missing = F.lit(False)
    for c in CROP_FILE_COLUMNS:
        missing = missing | F.col(c).isNull()
    for c in measures:
        missing = missing | F.isnan(c)
    year = start_year("year")
    negative = F.lit(False)
    for c in measures:
        negative = negative | (F.col(c) < 0)
    reason = (
        F.when(missing, "missing_value")
        .when(year.isNull() | (year < 1900), "bad_year")
        .when(negative, "negative_measure")
    )
    return lines.withColumn("reason", reason)


def crop_file_landing(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """Every delivered crop line, year parsed and state title-cased, stored as
    ``temp_agriculture``. With another ``mode`` an existing table is refused."""
    return store_table(land_crops(read_crop_lines(spark, tables_dir)), "temp_agriculture", mode=mode)


def rainfall_file_landing(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """Rainfall rows with title-cased state names, stored as ``temp_rainfall``."""
    return store_table(land_rainfall(read_rainfall(spark, tables_dir)), "temp_rainfall", mode=mode)


def crop_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line with its quarantine reason (null when valid). Lines
    with a reason are stored as ``quarantined_crop_lines``, valid ones as
    ``valid_crop_lines``, from which landing can go on."""
    tagged = quarantine_reason(read_crop_lines(spark, tables_dir))
    invalid = store_table(tagged.where("reason is not null"), "quarantined_crop_lines", mode="overwrite")
    valid = store_table(tagged.where("reason is null").drop("reason"), "valid_crop_lines", mode="overwrite")
    return invalid.unionByName(valid.withColumn("reason", F.lit(None).cast("string")))


# DuckDB reference: landed crop lines.
CROP_LANDING_SQL = f"""
SELECT {title_case_sql('state')} AS state, district, crop, {start_year_sql('year')} AS year,
       season, area, area_units, production, production_units, yield, source_file, received_at
FROM crop_production
"""

# DuckDB reference: landed rainfall rows.
RAINFALL_LANDING_SQL = f"""
SELECT {title_case_sql('states')} AS states, years, annual FROM rainfall_annual
"""

# DuckDB reference: delivered lines with their quarantine reason.
CROP_LINE_QUARANTINE_SQL = f"""
SELECT *,
  CASE
    WHEN state IS NULL OR district IS NULL OR crop IS NULL OR year IS NULL OR season IS NULL
      OR area IS NULL OR area_units IS NULL OR production IS NULL OR production_units IS NULL
      OR yield IS NULL OR isnan(area) OR isnan(production) OR isnan(yield) THEN 'missing_value'
    WHEN {start_year_sql('year')} IS NULL OR {start_year_sql('year')} < 1900 THEN 'bad_year'
    WHEN area < 0 OR production < 0 OR yield < 0 THEN 'negative_measure'
  END AS reason
FROM crop_production
"""
