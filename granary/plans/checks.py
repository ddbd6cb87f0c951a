"""Load checks: staging reconciled with the star built from it.

Each check is a DataFrame function of staging, dimensions and fact, so it can
run on tables just written by a load or on any stored warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.aggregates import duplicate_keys
from granary.operators.reconcile import (
    reconcile_columns,
    reconcile_count,
    reconcile_groups,
    reconcile_totals,
    self_compare_mismatches,
    spot_check,
)
from granary.plans.duckdb_sql import exact_sum_sql
from granary.plans.star import (
    CROP_STAR,
    DIM_CROP_SQL,
    DIM_UNITS_SQL,
    DIM_YEAR_SQL,
    FACT_SQL,
    WIDE_REPORT_SQL,
    StarTables,
    dimensions_from_tables,
    star_from_tables,
    wide_report_of,
)
from granary.plans.staging import STAGING_SQL

SPOT_CHECK_COLUMNS = ["state", "crop", "area_units", "yield", "annual_rainfall"]
UNIT_COLUMNS = ["area_units", "production_units"]
TOTAL_MEASURES = ["area", "production", "annual_rainfall"]


def _fact_with(star: StarTables, dim_name: str) -> DataFrame:
    d = CROP_STAR.dimension(dim_name)
    return star.fact.join(star.dims[dim_name], d.id_col, "inner")


def year_count(star: StarTables) -> DataFrame:
    return reconcile_count(star.staging, _fact_with(star, "dim_year"), "year")


def rows_per_year(star: StarTables) -> DataFrame:
    return reconcile_groups(star.staging, _fact_with(star, "dim_year"), ["year"])


def crop_count(star: StarTables) -> DataFrame:
    return reconcile_count(star.staging, _fact_with(star, "dim_crop"), "crop")


def rows_per_crop(star: StarTables) -> DataFrame:
    return reconcile_groups(star.staging, _fact_with(star, "dim_crop"), ["crop"])


def sample_records(star: StarTables, n: int = 10, seed: int = 0) -> DataFrame:
    target = wide_report_of(star.fact, star.dims)
    return spot_check(star.staging, target, "agri_id", SPOT_CHECK_COLUMNS, n, seed)


def crop_duplicates(star: StarTables) -> DataFrame:
    return crop_duplicates_in(star.dims)


def crop_duplicates_in(dims: Mapping[str, DataFrame]) -> DataFrame:
    return duplicate_keys(dims["dim_crop"], ["crop"])


def column_values(star: StarTables) -> DataFrame:
    target = wide_report_of(star.fact, star.dims)
    return reconcile_columns(star.staging, target, "agri_id", UNIT_COLUMNS)


def control_totals(star: StarTables) -> DataFrame:
    return reconcile_totals(star.staging, star.fact, TOTAL_MEASURES)


def units_self_compare(star: StarTables) -> DataFrame:
    return self_compare_mismatches(star.dims["dim_units"], star.fact, "units_id", "area_units")


# Each suite check with how its failures are counted.
SUITE = {
    "check_year_count": year_count,
    "check_rows_per_year": rows_per_year,
    "check_crop_count": crop_count,
    "check_rows_per_crop": rows_per_crop,
    "check_sample_records": sample_records,
    "check_duplicate_keys": crop_duplicates,
    "check_column_values": column_values,
    "check_control_totals": control_totals,
}


def run_checks(star: StarTables, checks: Mapping = SUITE) -> DataFrame:
    """One row per check: failing output rows and whether it passed.

    For the duplicate-key check every output row is a failure.
    """
    parts = []
    for name, check in checks.items():
        out = check(star)
        failing = F.lit(True) if "passed" not in out.columns else ~F.col("passed")
        parts.append(
            out.agg(F.count_if(failing).cast("bigint").alias("failures")).select(
                F.lit(name).alias("check_name"), "failures"
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn("passed", F.col("failures") == 0)


def check_year_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null years in staging against the fact joined to dim_year."""
    return year_count(star_from_tables(spark, tables_dir))


def check_rows_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per crop year in staging against the fact joined to dim_year."""
    return rows_per_year(star_from_tables(spark, tables_dir))


def check_crop_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null crops in staging against the fact joined to dim_crop."""
    return crop_count(star_from_tables(spark, tables_dir))


def check_rows_per_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per crop in staging against the fact joined to dim_crop."""
    return rows_per_crop(star_from_tables(spark, tables_dir))


def check_sample_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten repeatably sampled records compared between staging and the star."""
    return sample_records(star_from_tables(spark, tables_dir))


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crops held by more than one member of dim_crop (the dimension alone is built)."""
    return crop_duplicates_in(dimensions_from_tables(spark, tables_dir))


def check_column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows whose unit values differ from the star's."""
    return column_values(star_from_tables(spark, tables_dir))


def check_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact totals of area, production and rainfall in staging and fact."""
    return control_totals(star_from_tables(spark, tables_dir))


def check_units_self_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_units compared with itself through the fact (always 0 when ids are unique)."""
    return units_self_compare(star_from_tables(spark, tables_dir))


def load_checks_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load check on a freshly built warehouse, one pass/fail row each."""
    return run_checks(star_from_tables(spark, tables_dir))


_FACT_YEAR = f"(SELECT * FROM ({FACT_SQL}) f JOIN ({DIM_YEAR_SQL}) y USING (year_id))"
_FACT_CROP = f"(SELECT * FROM ({FACT_SQL}) f JOIN ({DIM_CROP_SQL}) k USING (crop_id))"

# DuckDB reference: year counts on both sides.
CHECK_YEAR_COUNT_SQL = f"""
SELECT s.c AS source_count, t.c AS target_count, s.c = t.c AS passed
FROM (SELECT count(year) c FROM ({STAGING_SQL}) x) s, (SELECT count(year) c FROM {_FACT_YEAR} x) t
"""

# DuckDB reference: crop counts on both sides.
CHECK_CROP_COUNT_SQL = f"""
SELECT s.c AS source_count, t.c AS target_count, s.c = t.c AS passed
FROM (SELECT count(crop) c FROM ({STAGING_SQL}) x) s, (SELECT count(crop) c FROM {_FACT_CROP} x) t
"""


def _groups_sql(key: str, target: str) -> str:
    return f"""
WITH s AS (SELECT {key}, count(*) n FROM ({STAGING_SQL}) x GROUP BY {key}),
t AS (SELECT {key}, count(*) n FROM {target} x GROUP BY {key})
SELECT coalesce(s.{key}, t.{key}) AS {key}, coalesce(s.n, 0) AS source_count,
       coalesce(t.n, 0) AS target_count, coalesce(s.n, 0) = coalesce(t.n, 0) AS passed
FROM s FULL OUTER JOIN t ON s.{key} IS NOT DISTINCT FROM t.{key}
ORDER BY 1 NULLS FIRST
"""


# DuckDB reference: rows per year on both sides.
CHECK_ROWS_PER_YEAR_SQL = _groups_sql("year", _FACT_YEAR)
# DuckDB reference: rows per crop on both sides.
CHECK_ROWS_PER_CROP_SQL = _groups_sql("crop", _FACT_CROP)

# DuckDB reference: crops held twice in dim_crop.
CHECK_DUPLICATE_KEYS_SQL = f"""
SELECT crop, count(*) AS row_count FROM ({DIM_CROP_SQL}) d GROUP BY crop HAVING count(*) > 1
"""

# DuckDB reference: unit mismatches between staging and the rebuilt record.
CHECK_COLUMN_VALUES_SQL = f"""
WITH s AS ({STAGING_SQL}), w AS ({WIDE_REPORT_SQL}),
m AS (SELECT count(*) FILTER (WHERE w.agri_id IS NULL
                                 OR s.area_units IS DISTINCT FROM w.area_units) AS a,
             count(*) FILTER (WHERE w.agri_id IS NULL
                                 OR s.production_units IS DISTINCT FROM w.production_units) AS p
      FROM s LEFT JOIN w USING (agri_id))
SELECT 'area_units' AS column_name, a AS mismatches, a = 0 AS passed FROM m
UNION ALL SELECT 'production_units', p, p = 0 FROM m
"""

# DuckDB reference: ten sampled records compared between staging and the star.
CHECK_SAMPLE_RECORDS_SQL = f"""
WITH s AS ({STAGING_SQL}), w AS ({WIDE_REPORT_SQL}),
ids AS (SELECT agri_id FROM s ORDER BY md5('0:' || agri_id::VARCHAR), agri_id LIMIT 10)
SELECT s.agri_id, s.state AS source_state, w.state AS target_state,
       s.crop AS source_crop, w.crop AS target_crop,
       s.area_units AS source_area_units, w.area_units AS target_area_units,
       s.yield AS source_yield, w.yield AS target_yield,
       s.annual_rainfall AS source_annual_rainfall, w.annual_rainfall AS target_annual_rainfall,
       s.state IS NOT DISTINCT FROM w.state AND s.crop IS NOT DISTINCT FROM w.crop
       AND s.area_units IS NOT DISTINCT FROM w.area_units AND s.yield IS NOT DISTINCT FROM w.yield
       AND s.annual_rainfall IS NOT DISTINCT FROM w.annual_rainfall AS passed
FROM s JOIN ids USING (agri_id) LEFT JOIN w USING (agri_id)
"""

# DuckDB reference: exact totals on both sides.
CHECK_CONTROL_TOTALS_SQL = f"""
WITH s AS (SELECT {exact_sum_sql('area')} a, {exact_sum_sql('production')} p,
                  {exact_sum_sql('annual_rainfall')} r FROM ({STAGING_SQL}) x),
f AS (SELECT {exact_sum_sql('area')} a, {exact_sum_sql('production')} p,
             {exact_sum_sql('annual_rainfall')} r FROM ({FACT_SQL}) x)
SELECT 'area' AS measure, s.a AS source_total, f.a AS target_total, s.a IS NOT DISTINCT FROM f.a AS passed FROM s, f
UNION ALL SELECT 'production', s.p, f.p, s.p IS NOT DISTINCT FROM f.p FROM s, f
UNION ALL SELECT 'annual_rainfall', s.r, f.r, s.r IS NOT DISTINCT FROM f.r FROM s, f
"""

# DuckDB reference: the self-comparison of dim_units through the fact.
CHECK_UNITS_SELF_COMPARE_SQL = f"""
WITH u AS ({DIM_UNITS_SQL}), f AS ({FACT_SQL}),
sub AS (SELECT u.units_id, u.area_units FROM u JOIN f USING (units_id))
SELECT count(*) FILTER (WHERE a.area_units <> b.area_units)::BIGINT AS mismatches
FROM u a LEFT JOIN sub b USING (units_id)
"""

# DuckDB reference: the suite, each check's failing rows counted.
LOAD_CHECKS_SUITE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) FILTER (WHERE {cond})::BIGINT AS failures, "
    f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM ({sql}) c"
    for name, sql, cond in [
        ("check_year_count", CHECK_YEAR_COUNT_SQL, "NOT passed"),
        ("check_rows_per_year", CHECK_ROWS_PER_YEAR_SQL, "NOT passed"),
        ("check_crop_count", CHECK_CROP_COUNT_SQL, "NOT passed"),
        ("check_rows_per_crop", CHECK_ROWS_PER_CROP_SQL, "NOT passed"),
        ("check_sample_records", CHECK_SAMPLE_RECORDS_SQL, "NOT passed"),
        ("check_duplicate_keys", CHECK_DUPLICATE_KEYS_SQL, "true"),
        ("check_column_values", CHECK_COLUMN_VALUES_SQL, "NOT passed"),
        ("check_control_totals", CHECK_CONTROL_TOTALS_SQL, "NOT passed"),
    ]
)
