"""Data-quality reports over the delivered crop lines and rainfall series.

They explain what the load keeps, merges and drops: repeated deliveries,
restated observations, late arrivals, spellings merged by title case, state
names that miss the rainfall series, and the crop lines the join loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.text import start_year, title_case
from granary.operators.aggregates import split_by_shared_hash
from granary.operators.joins import small_side
from granary.plans.duckdb_sql import start_year_sql, title_case_sql
from granary.plans.landing import (
    CROP_LANDING_SQL,
    RAINFALL_LANDING_SQL,
    land_crops,
    land_rainfall,
)
from granary.plans.staging import STAGING_SQL, number_staging, staging_rows_from_tables
from granary.sources.files import read_crop_lines, read_rainfall
from granary.sources.tables import store_table
from granary.sources.schemas import CROP_FILE_COLUMNS

OBSERVATION_KEY = ["state", "district", "crop", "year", "season"]


def exact_duplicates(lines: DataFrame) -> DataFrame:
    """Groups of identical crop-file lines (null equals null, NaN equals NaN),
    with how many lines and distinct files hold each."""
    hashed = lines.withColumn("line_hash", F.xxhash64(*CROP_FILE_COLUMNS))
    _, repeated = split_by_shared_hash(hashed, "line_hash")
    return (
        repeated.groupBy(*CROP_FILE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("source_file").alias("file_count"),
        )
        .where(F.col("line_count") > 1)
    )


def exact_duplicate_crop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop lines delivered more than once with identical content."""
    return exact_duplicates(read_crop_lines(spark, tables_dir))


def observation_key(lines: DataFrame) -> DataFrame:
    """Lines with their observation key normalised: text title-cased without
    trimming, the year parsed from its label."""
    return lines.withColumns(
        {
            "state": title_case("state"),
            "district": title_case("district"),
            "crop": title_case("crop"),
            "season": title_case("season"),
            "year": start_year("year"),
        }
    )


def conflicting_observations(lines: DataFrame) -> DataFrame:
    """Observation keys reported with more than one (area, production, yield).

    Two aggregation steps: distinct measure triples per key (grouping treats
    null as equal to null and NaN as equal to NaN), then triples per key.
    """
    keyed = observation_key(lines).na.drop("any", subset=OBSERVATION_KEY)
    versions = keyed.groupBy(*OBSERVATION_KEY, "area", "production", "yield").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        versions.groupBy(*OBSERVATION_KEY)
        .agg(
            F.sum("n").cast("bigint").alias("line_count"),
            F.count(F.lit(1)).alias("version_count"),
        )
        .where(F.col("version_count") > 1)
    )


def conflicting_crop_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation keys reported with more than one set of measures."""
    return conflicting_observations(read_crop_lines(spark, tables_dir))


def late_arrivals(lines: DataFrame, late_days: int = 730) -> DataFrame:
    """Per crop year: lines, lines arriving more than ``late_days`` after
    1 July of the year, and the largest lag in whole days."""
    year = start_year("year")
    season_start = F.make_timestamp(year, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros(season_start)) / F.lit(86_400_000_000))
    dated = lines.select(year.alias("year"), lag.cast("bigint").alias("lag_days")).where(
        F.col("year").isNotNull()
    )
    return dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("lag_days") > late_days).cast("bigint").alias("late_line_count"),
        F.max("lag_days").alias("max_lag_days"),
    )


def late_arrivals_by_crop_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late crop lines arrive relative to their crop year."""
    return late_arrivals(read_crop_lines(spark, tables_dir))


def delivery_summary(lines: DataFrame) -> DataFrame:
    """One row per delivered file: arrival, lines, unparseable years, year span."""
    year = start_year("year")
    return lines.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(year.isNull()).cast("bigint").alias("bad_year_count"),
        F.min(year).alias("min_year"),
        F.max(year).alias("max_year"),
    )


def file_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary line per delivered crop file."""
    return delivery_summary(read_crop_lines(spark, tables_dir))


def name_variants(lines: DataFrame) -> DataFrame:
    """Delivered spellings of each crop with the title-cased name they load as."""
    return (
        lines.where(F.col("crop").isNotNull())
        .groupBy(title_case("crop").alias("canonical"), "crop")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def crop_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spellings delivered for each crop name."""
    return name_variants(read_crop_lines(spark, tables_dir))


def unmatched_states(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Landed crop states that no rainfall state equals exactly, with their
    line counts and whether trimming both sides would match them."""
    rain_states = rainfall.select(F.col("states").alias("state")).distinct()
    trimmed = rainfall.select(F.trim("states").alias("trimmed")).distinct()
    counts = (
        crops.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    missing = counts.join(small_side(rain_states), "state", "left_anti")
    flagged = missing.join(
        small_side(trimmed.withColumn("_hit", F.lit(True))),
        F.trim(missing["state"]) == trimmed["trimmed"],
        "left",
    )
    return flagged.select("state", "line_count", F.coalesce("_hit", F.lit(False)).alias("trimmed_match"))


def state_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crop state names that find no rainfall state."""
    return unmatched_states(
        land_crops(read_crop_lines(spark, tables_dir)), land_rainfall(read_rainfall(spark, tables_dir))
    )


def rows_without_rainfall(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Landed crop lines that the state-year join drops, with the reason.

    ``no_year`` (year null), ``no_state`` (state null), ``unknown_state`` (no
    rainfall row for the state) or ``no_rainfall_year``. The rainfall keys are
    few (states times years), so both lookups are broadcast after a size check.
    """
    keys = rainfall.select("states", "years").distinct()
    lost = crops.join(
        small_side(keys), (crops["state"] == keys["states"]) & (crops["year"] == keys["years"]), "left_anti"
    )
    known = rainfall.select(F.col("states").alias("_known_state")).distinct()
    marked = lost.join(small_side(known), lost["state"] == known["_known_state"], "left")
    reason = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("state").isNull(), "no_state")
        .when(F.col("_known_state").isNull(), "unknown_state")
        .otherwise("no_rainfall_year")
    )
    return marked.select(*crops.columns, reason.alias("reason"))


def crop_rows_without_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed crop lines the state-year join loses, with the reason, stored as
    ``crop_rows_without_rainfall``."""
    lost = rows_without_rainfall(
        land_crops(read_crop_lines(spark, tables_dir)), land_rainfall(read_rainfall(spark, tables_dir))
    )
    return store_table(lost, "crop_rows_without_rainfall", mode="overwrite")


def account_for_lines(crops: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Per delivered file: its lines without a rainfall row, those dropped as
    incomplete, those staged, and the staging rows they make.

    A line's pairs depend on its state and year alone, so the small rainfall
    series is counted per key and no line is paired or shuffled.
    """
    usable = F.col("annual").isNotNull() & ~F.isnan("annual")
    keys = rainfall.groupBy("states", "years").agg(F.count_if(usable).alias("_usable"))
    complete = F.lit(True)
    for name in ("district", "crop", "season", "area", "area_units", "production", "production_units", "yield"):
        complete = complete & F.col(name).isNotNull()
    for name in ("area", "production", "yield"):
        complete = complete & ~F.isnan(name)
    paired = crops.join(small_side(keys), (crops["state"] == keys["states"]) & (crops["year"] == keys["years"]), "left")
    staged = F.when(complete, F.col("_usable")).otherwise(0)
    return paired.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("_usable").isNull()).alias("unmatched_lines"),
        F.count_if(F.col("_usable").isNotNull() & (staged == 0)).alias("incomplete_lines"),
        F.count_if(staged > 0).alias("staged_lines"),
        F.coalesce(F.sum(staged), F.lit(0)).cast("bigint").alias("staged_rows"),
    )


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivered crop line, file by file."""
    return account_for_lines(
        land_crops(read_crop_lines(spark, tables_dir)), land_rainfall(read_rainfall(spark, tables_dir))
    )


def rainfall_duplicates(rainfall: DataFrame) -> DataFrame:
    """State-years held by more than one landed rainfall row."""
    return (
        rainfall.groupBy("states", "years")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("annual").alias("distinct_values"),
        )
        .where(F.col("row_count") > 1)
    )


def rainfall_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall state-years repeated before the join, which would multiply crop rows."""
    return rainfall_duplicates(land_rainfall(read_rainfall(spark, tables_dir)))


def yield_mismatches(staging: DataFrame, abs_tol: float = 0.01, rel_tol: float = 0.01) -> DataFrame:
    """Staging rows whose reported yield differs from production / area by
    more than ``abs_tol`` and more than ``rel_tol`` of the computed yield."""
    computed = F.col("production") / F.col("area")
    diff = F.abs(F.col("yield") - F.col("computed_yield"))
    return (
        staging.where(F.col("area") > 0)
        .select("agri_id", "state", "crop", "year", "yield", computed.alias("computed_yield"))
        .where((diff > abs_tol) & (diff > rel_tol * F.abs(F.col("computed_yield"))))
    )


def yield_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows whose yield disagrees with production divided by area."""
    return yield_mismatches(number_staging(staging_rows_from_tables(spark, tables_dir)))


_LINES = "crop_production"
_KEYED = f"""(SELECT {title_case_sql('state')} AS state, {title_case_sql('district')} AS district,
  {title_case_sql('crop')} AS crop, {start_year_sql('year')} AS year, {title_case_sql('season')} AS season,
  area, production, yield FROM crop_production)"""

# DuckDB reference: identical delivered lines.
EXACT_DUPLICATE_CROP_LINES_SQL = f"""
SELECT {', '.join(CROP_FILE_COLUMNS)}, count(*) AS line_count, count(DISTINCT source_file) AS file_count
FROM {_LINES} GROUP BY ALL HAVING count(*) > 1
"""

# DuckDB reference: keys with conflicting measures.
CONFLICTING_CROP_OBSERVATIONS_SQL = f"""
WITH k AS (SELECT * FROM {_KEYED} x WHERE state IS NOT NULL AND district IS NOT NULL
           AND crop IS NOT NULL AND year IS NOT NULL AND season IS NOT NULL),
v AS (SELECT state, district, crop, year, season, area, production, yield, count(*) n FROM k GROUP BY ALL)
SELECT state, district, crop, year, season, sum(n)::BIGINT AS line_count, count(*) AS version_count
FROM v GROUP BY state, district, crop, year, season HAVING count(*) > 1
"""

# DuckDB reference: arrival lag per crop year.
LATE_ARRIVALS_BY_CROP_YEAR_SQL = f"""
WITH d AS (SELECT {start_year_sql('year')} AS year,
  floor((epoch_us(received_at) - epoch_us(make_timestamptz({start_year_sql('year')}, 7, 1, 0, 0, 0, 'UTC')))
        / 86400000000.0)::BIGINT AS lag_days
  FROM crop_production)
SELECT year, count(*) AS line_count, count(*) FILTER (WHERE lag_days > 730) AS late_line_count,
       max(lag_days) AS max_lag_days
FROM d WHERE year IS NOT NULL GROUP BY year
"""

# DuckDB reference: per delivered file.
FILE_DELIVERY_SUMMARY_SQL = f"""
SELECT source_file, min(received_at) AS received_at, count(*) AS line_count,
       count(*) FILTER (WHERE {start_year_sql('year')} IS NULL) AS bad_year_count,
       min({start_year_sql('year')}) AS min_year, max({start_year_sql('year')}) AS max_year
FROM crop_production GROUP BY source_file
"""

# DuckDB reference: spellings per title-cased crop.
CROP_NAME_VARIANTS_SQL = f"""
SELECT {title_case_sql('crop')} AS canonical, crop, count(*) AS line_count
FROM crop_production WHERE crop IS NOT NULL GROUP BY ALL
"""

# DuckDB reference: crop states missing from the rainfall series.
STATE_NAME_MISMATCHES_SQL = f"""
WITH c AS ({CROP_LANDING_SQL}), r AS ({RAINFALL_LANDING_SQL})
SELECT state, count(*) AS line_count,
       trim(state) IN (SELECT trim(states) FROM r WHERE states IS NOT NULL) AS trimmed_match
FROM c WHERE state IS NOT NULL AND state NOT IN (SELECT states FROM r WHERE states IS NOT NULL)
GROUP BY state
"""

# DuckDB reference: crop lines the join loses, with the reason.
CROP_ROWS_WITHOUT_RAINFALL_SQL = f"""
WITH c AS ({CROP_LANDING_SQL}), r AS ({RAINFALL_LANDING_SQL})
SELECT c.*, CASE WHEN year IS NULL THEN 'no_year' WHEN state IS NULL THEN 'no_state'
  WHEN state NOT IN (SELECT states FROM r WHERE states IS NOT NULL) THEN 'unknown_state'
  ELSE 'no_rainfall_year' END AS reason
FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.states = c.state AND r.years = c.year)
"""

# DuckDB reference: repeated rainfall state-years.
RAINFALL_DUPLICATE_KEYS_SQL = f"""
SELECT states, years, count(*) AS row_count, count(DISTINCT annual) AS distinct_values
FROM ({RAINFALL_LANDING_SQL}) r GROUP BY states, years HAVING count(*) > 1
"""

# DuckDB reference: yields that disagree with production / area.
YIELD_CONSISTENCY_CHECK_SQL = f"""
SELECT agri_id, state, crop, year, yield, production / area AS computed_yield
FROM ({STAGING_SQL}) s
WHERE area > 0 AND abs(yield - production / area) > 0.01
  AND abs(yield - production / area) > 0.01 * abs(production / area)
"""

# DuckDB reference: what became of each file's lines.
DELIVERY_RECONCILIATION_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS line, * FROM ({CROP_LANDING_SQL}) c),
p AS (SELECT l.line, any_value(l.source_file) AS source_file, count(r.states) AS pairs,
             count(*) FILTER (WHERE district IS NOT NULL AND crop IS NOT NULL AND season IS NOT NULL
               AND area IS NOT NULL AND area_units IS NOT NULL AND production IS NOT NULL
               AND production_units IS NOT NULL AND yield IS NOT NULL AND annual IS NOT NULL
               AND NOT isnan(area) AND NOT isnan(production) AND NOT isnan(yield) AND NOT isnan(annual)) AS staged
      FROM l LEFT JOIN ({RAINFALL_LANDING_SQL}) r ON l.state = r.states AND l.year = r.years GROUP BY l.line)
SELECT source_file, count(*) AS line_count, count(*) FILTER (WHERE pairs = 0) AS unmatched_lines,
       count(*) FILTER (WHERE pairs > 0 AND staged = 0) AS incomplete_lines,
       count(*) FILTER (WHERE staged > 0) AS staged_lines, sum(staged)::BIGINT AS staged_rows
FROM p GROUP BY source_file
"""
