"""Reports over staging: totals, rankings, trends and shares.

Every report starts from staging's bag of rows (ids are not needed), groups
first so that partial aggregates combine map-side, and only then applies
windows, which then see one row per group instead of one per line. Sums of
production and area are exact decimal sums rounded once to double, so totals
do not depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum, exact_sum_decimal
from granary.operators.aggregates import top_k_per_group
from granary.plans.duckdb_sql import exact_sum_sql
from granary.plans.staging import STAGING_ROWS_SQL, staging_rows_from_tables


def season_ranking(staging: DataFrame, season: str = "Kharif") -> DataFrame:
    """Total production per crop in one season, largest first.

    The season must match exactly (a value with trailing spaces is another
    season). Production is added whatever its unit, so bales, nuts and tonnes
    add up together. Ties order by crop.
    """
    return (
        staging.where(F.col("season") == season)
        .groupBy("crop")
        .agg(exact_sum("production").alias("total_production"))
        .select("crop", "total_production", F.lit(season).alias("season"))
        .orderBy(F.desc("total_production"), F.asc("crop"))
    )


def season_crop_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total production per crop in the Kharif season, largest first."""
    return season_ranking(staging_rows_from_tables(spark, tables_dir))


# DuckDB reference: Kharif production per crop.
SEASON_CROP_RANKING_SQL = f"""
SELECT crop, {exact_sum_sql('production')} AS total_production, season
FROM ({STAGING_ROWS_SQL}) s WHERE season = 'Kharif'
GROUP BY crop, season ORDER BY total_production DESC, crop
"""


def _div(num, den):
    """``num / den`` as double, null when the divisor is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def state_year_totals(staging: DataFrame) -> DataFrame:
    """Rows, area and production per state and crop year."""
    return staging.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("row_count"),
        exact_sum("area").alias("total_area"),
        exact_sum("production").alias("total_production"),
    )


def production_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total area and production per state and crop year."""
    return state_year_totals(staging_rows_from_tables(spark, tables_dir))


def top_crops(staging: DataFrame, k: int = 5) -> DataFrame:
    """The k crops with the largest production in every season (ties kept)."""
    totals = staging.groupBy("season", "crop").agg(exact_sum("production").alias("total_production"))
    return top_k_per_group(totals, ["season"], "total_production", k).select(
        "season", "crop", "total_production", "rank"
    )


def top_crops_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest crops by production in each season."""
    return top_crops(staging_rows_from_tables(spark, tables_dir))


def top_districts(staging: DataFrame, k: int = 10) -> DataFrame:
    """The k (state, district) pairs producing most of each crop (ties kept)."""
    totals = staging.groupBy("crop", "state", "district").agg(
        exact_sum("production").alias("total_production")
    )
    return top_k_per_group(totals, ["crop"], "total_production", k).select(
        "crop", "state", "district", "total_production", "rank"
    )


def top_districts_per_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten districts producing most of each crop over all years."""
    return top_districts(staging_rows_from_tables(spark, tables_dir))


def crop_shares(staging: DataFrame) -> DataFrame:
    """Each crop's share of its state's production; units add as they stand."""
    per_crop = staging.groupBy("state", "crop").agg(exact_sum_decimal("production").alias("p"))
    per_state = per_crop.groupBy("state").agg(F.sum("p").alias("sp"))
    joined = per_crop.join(per_state, "state")
    return joined.select(
        "state",
        "crop",
        F.col("p").cast("double").alias("crop_production"),
        F.col("sp").cast("double").alias("state_production"),
        F.when(F.col("sp") != 0, F.col("p").cast("double") / F.col("sp").cast("double")).alias("share"),
    )


def crop_share_of_state_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crop's share of its state's total production over all years."""
    return crop_shares(staging_rows_from_tables(spark, tables_dir))


def _state_crop_year(staging: DataFrame) -> DataFrame:
    return staging.groupBy("state", "crop", "year").agg(
        exact_sum_decimal("production").alias("p")
    )


def yoy_change(staging: DataFrame) -> DataFrame:
    """Production per state, crop and year against the previous calendar year."""
    cur = _state_crop_year(staging)
    prev = cur.select(
        "state", "crop", (F.col("year") + 1).alias("year"), F.col("p").alias("pp")
    )
    joined = cur.join(prev, ["state", "crop", "year"], "left")
    return joined.select(
        "state",
        "crop",
        "year",
        F.col("p").cast("double").alias("total_production"),
        F.col("pp").cast("double").alias("previous_production"),
        (F.col("p") - F.col("pp")).cast("double").alias("change"),
    )


def yoy_production_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of production per state and crop."""
    return yoy_change(staging_rows_from_tables(spark, tables_dir))


def rolling_yield(staging: DataFrame, years: int = 3) -> DataFrame:
    """Yield over the trailing ``years`` crop years per state and crop.

    Aggregates per (state, crop, year) first; the range window then spans at
    most ``years`` yearly rows.
    """
    yearly = (
        staging.where(F.col("area") > 0)
        .groupBy("state", "crop", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_sum_decimal("area").alias("a"),
            exact_sum_decimal("production").alias("p"),
        )
    )
    w = Window.partitionBy("state", "crop").orderBy("year").rangeBetween(-(years - 1), 0)
    return yearly.select(
        "state",
        "crop",
        "year",
        F.sum("n").over(w).cast("bigint").alias("rows_in_window"),
        _div(F.sum("p").over(w), F.sum("a").over(w)).alias("yield_3y"),
    )


def rolling_three_year_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-year moving yield per state and crop."""
    return rolling_yield(staging_rows_from_tables(spark, tables_dir))


def cumulative_by_state(staging: DataFrame) -> DataFrame:
    """Production per state and year with its running total over years."""
    yearly = staging.groupBy("state", "year").agg(exact_sum_decimal("production").alias("p"))
    w = Window.partitionBy("state").orderBy("year").rangeBetween(Window.unboundedPreceding, 0)
    return yearly.select(
        "state",
        "year",
        F.col("p").cast("double").alias("total_production"),
        F.sum("p").over(w).cast("double").alias("cumulative_production"),
    )


def cumulative_production_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of production per state across crop years."""
    return cumulative_by_state(staging_rows_from_tables(spark, tables_dir))


def rollup_state_district(staging: DataFrame) -> DataFrame:
    """District, state and grand totals in one result."""
    rolled = staging.rollup("state", "district").agg(
        F.grouping_id().alias("g"),
        F.count(F.lit(1)).alias("row_count"),
        exact_sum("production").alias("total_production"),
    )
    level = F.when(F.col("g") == 0, "district").when(F.col("g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "district", "row_count", "total_production")


def production_rollup_state_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production totals at district, state and grand-total level."""
    return rollup_state_district(staging_rows_from_tables(spark, tables_dir))


# Season columns of the pivot and the staged season value each one holds.
SEASON_COLUMNS = {
    "kharif": "Kharif",
    "rabi": "Rabi",
    "whole_year": "Whole Year",
    "summer": "Summer",
    "autumn": "Autumn",
    "winter": "Winter",
}


def season_pivot(staging: DataFrame) -> DataFrame:
    """Production per state and year, one column per season.

    The season values are listed, so Spark pivots without a distinct pass;
    other spellings (such as padded ones) fall in no column.
    """
    pivoted = (
        staging.groupBy("state", "year")
        .pivot("season", list(SEASON_COLUMNS.values()))
        .agg(exact_sum("production"))
    )
    return pivoted.select(
        "state", "year", *[F.col(f"`{v}`").alias(k) for k, v in SEASON_COLUMNS.items()]
    )


def season_pivot_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production per state and year with one column per season."""
    return season_pivot(staging_rows_from_tables(spark, tables_dir))


def district_diversity(staging: DataFrame) -> DataFrame:
    """Distinct crops, seasons and years reported per district."""
    return staging.groupBy("state", "district").agg(
        F.countDistinct("crop").alias("distinct_crops"),
        F.countDistinct("season").alias("distinct_seasons"),
        F.countDistinct("year").alias("distinct_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def crop_diversity_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crops, seasons and years each district reports."""
    return district_diversity(staging_rows_from_tables(spark, tables_dir))


def season_year_cube(staging: DataFrame) -> DataFrame:
    """Production for every season and year, each alone, and overall."""
    cubed = staging.cube("season", "year").agg(
        F.grouping("season").alias("gs"),
        F.grouping("year").alias("gy"),
        F.count(F.lit(1)).alias("row_count"),
        exact_sum("production").alias("total_production"),
    )
    return cubed.select(
        "season",
        "year",
        (F.col("gs") == 1).alias("season_total"),
        (F.col("gy") == 1).alias("year_total"),
        "row_count",
        "total_production",
    )


def production_cube_season_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production totals for every combination of season and year, with subtotals."""
    return season_year_cube(staging_rows_from_tables(spark, tables_dir))


def leading_states(staging: DataFrame) -> DataFrame:
    """The largest producing state of each crop and year, with its share.

    Aggregated per (crop, year, state) first, so the ranking window sees one
    row per state of a crop-year.
    """
    per_state = staging.groupBy("crop", "year", "state").agg(
        exact_sum_decimal("production").alias("p")
    )
    w = Window.partitionBy("crop", "year")
    ranked = per_state.select(
        "*",
        F.row_number().over(w.orderBy(F.desc("p"), F.asc("state"))).alias("rn"),
        F.sum("p").over(w).alias("total"),
    )
    return ranked.where(F.col("rn") == 1).select(
        "crop",
        "year",
        "state",
        F.col("p").cast("double").alias("state_production"),
        F.when(F.col("total") != 0, F.col("p").cast("double") / F.col("total").cast("double")).alias(
            "share"
        ),
    )


def leading_state_per_crop_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state producing most of each crop in each year, with its share."""
    return leading_states(staging_rows_from_tables(spark, tables_dir))


def crop_ranks(staging: DataFrame) -> DataFrame:
    """National production rank of each crop per year and its move."""
    totals = staging.groupBy("crop", "year").agg(exact_sum_decimal("production").alias("p"))
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("p"))).cast("int")
    )
    prev = ranked.select("crop", (F.col("year") + 1).alias("year"), F.col("rank").alias("previous_rank"))
    joined = ranked.join(prev, ["crop", "year"], "left")
    return joined.select(
        "crop",
        "year",
        F.col("p").cast("double").alias("total_production"),
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def crop_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crop's national production rank per year and its change."""
    return crop_ranks(staging_rows_from_tables(spark, tables_dir))


def reporting_gaps(staging: DataFrame) -> DataFrame:
    """Districts with years missing between their first and last report."""
    spans = staging.groupBy("state", "district").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("year").alias("n"),
    )
    missing = (F.col("last_year") - F.col("first_year") + 1 - F.col("n")).cast("bigint")
    return spans.select(
        "state", "district", "first_year", "last_year", missing.alias("missing_years")
    ).where(F.col("missing_years") > 0)


def district_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts with years missing between their first and last report."""
    return reporting_gaps(staging_rows_from_tables(spark, tables_dir))


def unit_mix(staging: DataFrame) -> DataFrame:
    """Rows and production per crop and unit pair."""
    return staging.groupBy("crop", "area_units", "production_units").agg(
        F.count(F.lit(1)).alias("row_count"),
        exact_sum("production").alias("total_production"),
    )


def unit_mix_by_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which unit pairs each crop is reported in."""
    return unit_mix(staging_rows_from_tables(spark, tables_dir))


def name_collisions(staging: DataFrame) -> DataFrame:
    """District names used in more than one state."""
    return (
        staging.groupBy("district")
        .agg(
            F.countDistinct("state").alias("state_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("state_count") > 1)
    )


def district_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District names that occur in more than one state in staging."""
    return name_collisions(staging_rows_from_tables(spark, tables_dir))


_S = f"({STAGING_ROWS_SQL}) s"

# DuckDB reference: totals per state and year.
PRODUCTION_BY_STATE_YEAR_SQL = f"""
SELECT state, year, count(*) AS row_count, {exact_sum_sql('area')} AS total_area,
       {exact_sum_sql('production')} AS total_production
FROM {_S} GROUP BY state, year
"""

# DuckDB reference: five largest crops per season.
TOP_CROPS_PER_SEASON_SQL = f"""
SELECT * FROM (
  SELECT season, crop, t AS total_production, rank() OVER (PARTITION BY season ORDER BY t DESC)::INT AS rank
  FROM (SELECT season, crop, {exact_sum_sql('production')} t FROM {_S} GROUP BY season, crop) x
) y WHERE rank <= 5
"""

# DuckDB reference: ten largest districts per crop.
TOP_DISTRICTS_PER_CROP_SQL = f"""
SELECT * FROM (
  SELECT crop, state, district, t AS total_production,
         rank() OVER (PARTITION BY crop ORDER BY t DESC)::INT AS rank
  FROM (SELECT crop, state, district, {exact_sum_sql('production')} t FROM {_S}
        GROUP BY crop, state, district) x
) y WHERE rank <= 10
"""

# DuckDB reference: crop shares of state production.
CROP_SHARE_OF_STATE_PRODUCTION_SQL = f"""
WITH c AS (SELECT state, crop, sum(production::DECIMAL(28,6)) p FROM {_S} GROUP BY state, crop),
st AS (SELECT state, sum(p) sp FROM c GROUP BY state)
SELECT state, crop, p::DOUBLE AS crop_production, sp::DOUBLE AS state_production,
       CASE WHEN sp <> 0 THEN p::DOUBLE / sp::DOUBLE END AS share
FROM c JOIN st USING (state)
"""

# DuckDB reference: year-over-year change.
YOY_PRODUCTION_CHANGE_SQL = f"""
WITH c AS (SELECT state, crop, year, sum(production::DECIMAL(28,6)) p FROM {_S} GROUP BY ALL)
SELECT a.state, a.crop, a.year, a.p::DOUBLE AS total_production, b.p::DOUBLE AS previous_production,
       (a.p - b.p)::DOUBLE AS change
FROM c a LEFT JOIN c b ON a.state = b.state AND a.crop = b.crop AND b.year = a.year - 1
"""

# DuckDB reference: three-year moving yield.
ROLLING_THREE_YEAR_YIELD_SQL = f"""
WITH c AS (SELECT state, crop, year, count(*) n, sum(area::DECIMAL(28,6)) a,
                  sum(production::DECIMAL(28,6)) p
           FROM {_S} WHERE area > 0 GROUP BY ALL)
SELECT x.state, x.crop, x.year, sum(y.n)::BIGINT AS rows_in_window,
       CASE WHEN sum(y.a) <> 0 THEN sum(y.p)::DOUBLE / sum(y.a)::DOUBLE END AS yield_3y
FROM c x JOIN c y ON x.state = y.state AND x.crop = y.crop AND y.year BETWEEN x.year - 2 AND x.year
GROUP BY x.state, x.crop, x.year
"""

# DuckDB reference: running production per state.
CUMULATIVE_PRODUCTION_BY_STATE_SQL = f"""
WITH c AS (SELECT state, year, sum(production::DECIMAL(28,6)) p FROM {_S} GROUP BY ALL)
SELECT state, year, p::DOUBLE AS total_production,
       (sum(p) OVER (PARTITION BY state ORDER BY year))::DOUBLE AS cumulative_production
FROM c
"""

# DuckDB reference: district, state and grand totals.
PRODUCTION_ROLLUP_STATE_DISTRICT_SQL = f"""
SELECT CASE grouping(state, district) WHEN 0 THEN 'district' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, district, count(*) AS row_count, {exact_sum_sql('production')} AS total_production
FROM {_S} GROUP BY ROLLUP (state, district)
"""

# DuckDB reference: production per state and year by season column.
SEASON_PIVOT_BY_STATE_YEAR_SQL = f"""
SELECT state, year,
  {', '.join(f"CAST(sum(CAST(production AS DECIMAL(28,6))) FILTER (WHERE season = '{v}') AS DOUBLE) AS {k}" for k, v in SEASON_COLUMNS.items())}
FROM {_S} GROUP BY state, year
"""

# DuckDB reference: distinct crops, seasons and years per district.
CROP_DIVERSITY_PER_DISTRICT_SQL = f"""
SELECT state, district, count(DISTINCT crop) AS distinct_crops, count(DISTINCT season) AS distinct_seasons,
       count(DISTINCT year) AS distinct_years, min(year) AS first_year, max(year) AS last_year
FROM {_S} GROUP BY state, district
"""

# DuckDB reference: season and year cube.
PRODUCTION_CUBE_SEASON_YEAR_SQL = f"""
SELECT season, year, grouping(season) = 1 AS season_total, grouping(year) = 1 AS year_total,
       count(*) AS row_count, {exact_sum_sql('production')} AS total_production
FROM {_S} GROUP BY CUBE (season, year)
"""

# DuckDB reference: leading state per crop and year.
LEADING_STATE_PER_CROP_YEAR_SQL = f"""
WITH c AS (SELECT crop, year, state, sum(production::DECIMAL(28,6)) p FROM {_S} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY crop, year ORDER BY p DESC, state) rn,
             sum(p) OVER (PARTITION BY crop, year) t FROM c)
SELECT crop, year, state, p::DOUBLE AS state_production,
       CASE WHEN t <> 0 THEN p::DOUBLE / t::DOUBLE END AS share
FROM r WHERE rn = 1
"""

# DuckDB reference: crop rank per year and its change.
CROP_RANK_CHANGE_SQL = f"""
WITH c AS (SELECT crop, year, sum(production::DECIMAL(28,6)) p FROM {_S} GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY p DESC)::INT rk FROM c)
SELECT a.crop, a.year, a.p::DOUBLE AS total_production, a.rk AS rank, b.rk AS previous_rank,
       (b.rk - a.rk)::INT AS rank_change
FROM r a LEFT JOIN r b ON a.crop = b.crop AND b.year = a.year - 1
"""

# DuckDB reference: districts with reporting gaps.
DISTRICT_REPORTING_GAPS_SQL = f"""
SELECT * FROM (
  SELECT state, district, min(year) AS first_year, max(year) AS last_year,
         (max(year) - min(year) + 1 - count(DISTINCT year))::BIGINT AS missing_years
  FROM {_S} GROUP BY state, district) x
WHERE missing_years > 0
"""

# DuckDB reference: unit pairs per crop.
UNIT_MIX_BY_CROP_SQL = f"""
SELECT crop, area_units, production_units, count(*) AS row_count,
       {exact_sum_sql('production')} AS total_production
FROM {_S} GROUP BY ALL
"""

# DuckDB reference: district names shared by states.
DISTRICT_NAME_COLLISIONS_SQL = f"""
SELECT district, count(DISTINCT state) AS state_count, count(*) AS row_count
FROM {_S} GROUP BY district HAVING count(DISTINCT state) > 1
"""
