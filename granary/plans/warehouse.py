"""The whole load: delivered files to a published star schema.

Each layer is written once and read back from storage by the next, so the
cleaning and the id sort run once per load and the dimensions and fact read
stored staging. All eleven tables of a run are published together (see
:class:`~granary.sources.tables.TablePublisher`), which makes a rerun after a
stop end in the same warehouse as one clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.plans.landing import land_crops, land_rainfall
from granary.plans.star import CROP_STAR, build_dimensions, build_fact, wide_report_of
from granary.plans.staging import build_source, clean_staging, number_staging
from granary.sources.files import read_crop_lines, read_rainfall
from granary.sources.tables import TableExistsError, TablePublisher

# Tables of one load, in the order they are written.
WAREHOUSE_TABLES = [
    "temp_agriculture",
    "temp_rainfall",
    "temp_source",
    "source_agriculture",
    "staging_agriculture",
    "dim_country",
    "dim_crop",
    "dim_units",
    "dim_season",
    "dim_year",
    "fact_agriculture",
]

# Watermark of a warehouse without lines, before any arrival time.
NOTHING_LOADED = -(1 << 62)

# Database the packaged jobs load into.
DEFAULT_DATABASE = "crop_warehouse"


def existing_tables(spark: SparkSession, database: str) -> list[str]:
    return [t for t in WAREHOUSE_TABLES if spark.catalog.tableExists(f"{database}.{t}")]


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """``(table_name, row_count)`` of each stored warehouse table."""
    parts = [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(
    spark: SparkSession,
    crop_lines: DataFrame,
    rainfall: DataFrame,
    database: str = DEFAULT_DATABASE,
    as_of: str | dt.date | None = None,
    mode: str = "errorifexists",
    location: str | None = None,
    validate_rainfall: bool = False,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build and publish all eleven tables; return their row counts.

    ``crop_lines`` and ``rainfall`` are the delivered inputs read with their
    declared schemas. Unless ``mode`` is ``overwrite``, the load fails before
    writing anything if any of the tables exists. ``as_of`` dates every
    dimension member of the run (today when not given). ``on_table_written``
    is called with each table name once its folder is complete.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    found = existing_tables(spark, database)
    if found and mode != "overwrite":
        raise TableExistsError(f"{database} already holds {', '.join(found)}")
    pub = TablePublisher(spark, database, location)

    def stage(name: str, df: DataFrame) -> DataFrame:
        stored = pub.stage(name, df)
        if on_table_written is not None:
            on_table_written(name)
        return stored

    landed = stage("temp_agriculture", land_crops(crop_lines))
    rain = stage("temp_rainfall", land_rainfall(rainfall))
    source = stage("temp_source", build_source(landed, rain, validate=validate_rainfall))
    stage("source_agriculture", source)
    # Staging is a projection and filter of the stored source, so the id
    # operator reads it twice instead of copying it first.
    staging = stage("staging_agriculture", number_staging(clean_staging(source), stable_input=True))
    built = build_dimensions(staging, CROP_STAR, as_of)
    dims = {name: stage(name, dim) for name, dim in built.items()}
    stage("fact_agriculture", build_fact(staging, dims))
    last = landed.agg(F.max(F.unix_micros("received_at"))).first()[0]
    pub.publish(NOTHING_LOADED if last is None else last, whole=True)
    return table_counts(spark, database)


def restart_warehouse_load(
    spark: SparkSession,
    crop_lines: DataFrame,
    rainfall: DataFrame,
    database: str = DEFAULT_DATABASE,
    as_of: str | dt.date | None = None,
    location: str | None = None,
) -> DataFrame:
    """Rerun a load that stopped part-way.

    Whatever the stopped attempt left (tables published from an older run,
    or folders of its own that were never published), a new run writes every
    table to fresh folders and publishes them all together, so no table keeps
    rows of the stopped attempt and dimension and fact ids come from one run.
    """
    return load_warehouse(
        spark, crop_lines, rainfall, database, as_of, mode="overwrite", location=location
    )


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered inputs into the ``crop_warehouse`` database,
    replacing a previous load, and report each table's row count."""
    return load_warehouse(
        spark,
        read_crop_lines(spark, tables_dir),
        read_rainfall(spark, tables_dir),
        mode="overwrite",
    )


def warehouse_load_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the load of ``crop_warehouse`` after a stop, replacing whatever
    the stopped attempt left, and report each table's row count."""
    return restart_warehouse_load(spark, read_crop_lines(spark, tables_dir), read_rainfall(spark, tables_dir))


def export_by_year(wide: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the wide report under ``path``, one sub-folder per crop year, and
    return ``(year, row_count)`` read back from the written folder.

    ``mode="overwrite"`` replaces the folder's whole content. Rows are
    range-partitioned on (year, agri_id) before writing, so each task writes
    into few year folders and a year holding many rows is split over tasks.
    """
    wide.repartitionByRange("year", "agri_id").write.mode(mode).partitionBy("year").parquet(path)
    back = wide.sparkSession.read.parquet(path)
    return back.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def fact_partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the wide report by crop year into a new run folder under the
    session's warehouse folder (``exports/wide_report_by_year/v<run>``).

    Each run writes its own folder, so no earlier export is touched; a caller
    who wants one folder replaced in place passes it to ``export_by_year``
    with ``mode="overwrite"``.
    """
    from granary.plans.star import star_from_tables
    from granary.sources.tables import new_run_id

    star = star_from_tables(spark, tables_dir)
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{root}/exports/wide_report_by_year/v{new_run_id()}"
    return export_by_year(wide_report_of(star.fact, star.dims), folder)


def _warehouse_load_sql() -> str:
    from granary.plans.landing import CROP_LANDING_SQL, RAINFALL_LANDING_SQL
    from granary.plans.staging import SOURCE_SQL, STAGING_ROWS_SQL
    from granary.plans.star import (
        DIM_COUNTRY_SQL,
        DIM_CROP_SQL,
        DIM_SEASON_SQL,
        DIM_UNITS_SQL,
        DIM_YEAR_SQL,
        FACT_SQL,
    )

    tables = {
        "temp_agriculture": CROP_LANDING_SQL,
        "temp_rainfall": RAINFALL_LANDING_SQL,
        "temp_source": SOURCE_SQL,
        "source_agriculture": SOURCE_SQL,
        "staging_agriculture": STAGING_ROWS_SQL,
        "dim_country": DIM_COUNTRY_SQL,
        "dim_crop": DIM_CROP_SQL,
        "dim_units": DIM_UNITS_SQL,
        "dim_season": DIM_SEASON_SQL,
        "dim_year": DIM_YEAR_SQL,
        "fact_agriculture": FACT_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"
        for name, sql in tables.items()
    )


# DuckDB reference: row counts of the eleven tables of a load.
WAREHOUSE_LOAD_SQL = _warehouse_load_sql()


def _export_sql() -> str:
    from granary.plans.star import WIDE_REPORT_SQL

    return f"SELECT year, count(*) AS row_count FROM ({WIDE_REPORT_SQL}) w GROUP BY year"


# DuckDB reference: rows per crop year of the exported wide report.
FACT_PARTITIONED_EXPORT_SQL = _export_sql()
