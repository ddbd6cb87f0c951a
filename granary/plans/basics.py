"""The warehouse's building blocks run one at a time over the delivered tables.

Each job shows one step of the load on its own: storing and scanning tables,
renaming and dropping columns, dropping incomplete rows, the partial star
join, plain counts and totals, distinct members and a first-rows preview.
The larger jobs (landing, staging, dimensions, fact, reports, checks) live in
their own modules and are built from the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.aggregates import total_by
from granary.operators.columns import drop_at, drop_incomplete
from granary.plans.duckdb_sql import exact_sum_sql
from granary.plans.landing import CROP_LANDING_SQL, RAINFALL_LANDING_SQL, land_crops, land_rainfall
from granary.plans.star import FACT_SQL, DIM_CROP_SQL, DIM_YEAR_SQL, denormalize, star_from_tables
from granary.plans.staging import (
    SOURCE_SQL,
    STAGING_ROWS_SQL,
    STAGING_SELECTION,
    STAGING_SQL,
    select_staging_columns,
    source_from_tables,
    staging_from_tables,
    staging_rows_from_tables,
)
from granary.sources.files import read_crop_lines, read_rainfall
from granary.sources.tables import LAYER_DATABASE, TablePublisher, create_table_as, store_table


def table_sink(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """Store the landed crop lines as the table ``stored_crop_lines`` and return
    it. With another ``mode`` an existing table is refused."""
    return store_table(land_crops(read_crop_lines(spark, tables_dir)), "stored_crop_lines", mode=mode)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landed rainfall as ``stored_rainfall`` and scan the whole table."""
    return store_table(land_rainfall(read_rainfall(spark, tables_dir)), "stored_rainfall", mode="overwrite")


def create_source_table(spark: SparkSession, tables_dir: str, database: str = LAYER_DATABASE) -> DataFrame:
    """The source layer stored by ``CREATE TABLE ... AS SELECT`` over the
    landed crop lines and rainfall, registered as temporary views.

    Each run writes a new external folder; the catalog entry of an earlier
    run is dropped first (its files stay where they are).
    """
    land_crops(read_crop_lines(spark, tables_dir)).createOrReplaceTempView("landed_crop_lines")
    land_rainfall(read_rainfall(spark, tables_dir)).createOrReplaceTempView("landed_rainfall")
    pub = TablePublisher(spark, database)
    name = f"{database}.source_ctas"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    query = (
        "SELECT * FROM landed_crop_lines c JOIN landed_rainfall r "
        "ON c.state = r.states AND c.year = r.years"
    )
    return create_table_as(spark, name, query, location=pub.path_of("source_ctas"))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source's staging columns under their staging names, uncleaned."""
    return select_staging_columns(source_from_tables(spark, tables_dir))


def drop_crop_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source without the crop side's state and year (positions 0 and
    3, both resolved against the joined columns before dropping)."""
    return drop_at(source_from_tables(spark, tables_dir), [0, 3])


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed source rows with no null or NaN in any column, not yet title-cased."""
    return drop_incomplete(rename_columns(spark, tables_dir))


def partial_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact joined only to the dimensions owning crop and year."""
    star = star_from_tables(spark, tables_dir)
    joined = denormalize(star.fact, star.dims, attributes=["crop", "year"])
    return joined.select(*star.fact.columns, "crop", "year")


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the fact table (one row)."""
    return star_from_tables(spark, tables_dir).fact.agg(F.count(F.lit(1)).alias("row_count"))


def production_by_crop_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact production total per crop and season."""
    return total_by(staging_rows_from_tables(spark, tables_dir), ["crop", "season"], ["production"])


def global_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact totals of area, production and rainfall over staging (one row)."""
    return total_by(staging_rows_from_tables(spark, tables_dir), [], ["area", "production", "annual_rainfall"])


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (state, district) pairs of staging."""
    return staging_rows_from_tables(spark, tables_dir).select("state", "district").distinct()


def first_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A preview: the first ``n`` staging rows by ``agri_id``."""
    return staging_from_tables(spark, tables_dir).orderBy("agri_id").limit(n)


# DuckDB reference: landed crop lines as stored.
TABLE_SINK_SQL = CROP_LANDING_SQL

# DuckDB reference: landed rainfall as stored.
TABLE_SCAN_SQL = RAINFALL_LANDING_SQL

# DuckDB reference: the source layer stored by CTAS.
CREATE_SOURCE_TABLE_SQL = SOURCE_SQL

# DuckDB reference: renamed staging columns of the source.
RENAME_COLUMNS_SQL = f"""
SELECT {', '.join(f'{s} AS {t}' for s, t in STAGING_SELECTION.items())} FROM ({SOURCE_SQL}) s
"""

# DuckDB reference: the source without the crop side's state and year.
DROP_CROP_KEYS_SQL = f"""
SELECT district, crop, season, area, area_units, production, production_units, yield,
       source_file, received_at, states, years, annual
FROM ({SOURCE_SQL}) s
"""

# DuckDB reference: renamed rows without nulls or NaN.
COMPLETE_ROWS_SQL = f"""
SELECT * FROM ({RENAME_COLUMNS_SQL}) r
WHERE {' AND '.join(f'{t} IS NOT NULL' for t in STAGING_SELECTION.values())}
  AND NOT isnan(area) AND NOT isnan(production) AND NOT isnan(yield) AND NOT isnan(annual_rainfall)
"""

# DuckDB reference: the fact with crop and year attached.
PARTIAL_STAR_JOIN_SQL = f"""
SELECT f.*, k.crop, y.year
FROM ({FACT_SQL}) f JOIN ({DIM_CROP_SQL}) k USING (crop_id) JOIN ({DIM_YEAR_SQL}) y USING (year_id)
"""

# DuckDB reference: fact row count.
COUNT_ROWS_SQL = f"SELECT count(*) AS row_count FROM ({STAGING_ROWS_SQL}) s"

# DuckDB reference: production per crop and season.
PRODUCTION_BY_CROP_SEASON_SQL = f"""
SELECT crop, season, {exact_sum_sql('production')} AS production FROM ({STAGING_ROWS_SQL}) s GROUP BY ALL
"""

# DuckDB reference: global totals.
GLOBAL_SUMS_SQL = f"""
SELECT {exact_sum_sql('area')} AS area, {exact_sum_sql('production')} AS production,
       {exact_sum_sql('annual_rainfall')} AS annual_rainfall
FROM ({STAGING_ROWS_SQL}) s
"""

# DuckDB reference: distinct locations.
DISTINCT_LOCATIONS_SQL = f"SELECT DISTINCT state, district FROM ({STAGING_ROWS_SQL}) s"

# DuckDB reference: the first ten staging rows.
FIRST_ROWS_SQL = f"SELECT * FROM ({STAGING_SQL}) s ORDER BY agri_id LIMIT 10"
