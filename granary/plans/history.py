"""Every version of each crop observation, with the time it was valid.

A delivered line or a correction reports an observation as known from its
arrival on. Reports of one observation are put in order, those that change
nothing are dropped, and each remaining one holds until the next. With this
history any report can be rebuilt as it would have looked on a past day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.exact import exact_sum
from granary.functions.text import title_case_columns
from granary.operators.columns import drop_incomplete
from granary.operators.joins import small_side
from granary.plans.duckdb_sql import start_year_sql, title_case_sql
from granary.plans.landing import RAINFALL_LANDING_SQL, land_rainfall
from granary.plans.quality import OBSERVATION_KEY, observation_key
from granary.plans.staging import number_staging
from granary.plans.star import store_star
from granary.sources.files import read_corrections, read_crop_lines, read_rainfall
from granary.sources.schemas import STAGING_ORDER
from granary.sources.tables import store_table

VERSIONED = ["area", "production", "yield"]
UNITS = ["area_units", "production_units"]
# Database of the warehouse in which every observation counts once.
CURRENT_DATABASE = "crop_current"


def observation_reports(crop_lines: DataFrame, corrections: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Lines and corrections alike, as reports of observations with a full key
    and the columns ``more``. ``live`` is false where a correction withdraws its observation."""
    lines = observation_key(crop_lines).withColumns(
        {"correction_id": F.lit(None).cast("long"), "live": F.lit(True), "corrects": F.lit(False)}
    )
    changes = observation_key(corrections).withColumns({"live": F.col("action") == "upsert", "corrects": F.lit(True)})
    columns = [*OBSERVATION_KEY, "received_at", "corrects", "correction_id", *VERSIONED, "live", *more]
    return lines.select(*columns).unionByName(changes.select(*columns)).na.drop("any", subset=OBSERVATION_KEY)


def observation_versions(crop_lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per version: the observation's key, ``valid_from``, ``valid_to``
    (null while in force) and the measures.

    Of several reports at the same time a correction beats a line, then the
    larger correction id and the larger measures win. One aggregation finds the
    winners before any sort, so a line repeated many times costs one row.
    Reports without a full key are ignored.
    """
    reports = observation_reports(crop_lines, corrections)
    winner = F.max(F.struct("corrects", "correction_id", *VERSIONED, "live")).alias("report")
    settled = reports.groupBy(*OBSERVATION_KEY, "received_at").agg(winner)
    # What is known afterwards: the measures, or nothing after a withdrawal.
    known = F.when(F.col("report.live"), F.struct(*[F.col(f"report.{c}").alias(c) for c in VERSIONED]))
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("received_at")
    changed = (
        settled.withColumn("known", known)
        .withColumn("before", F.lag("known").over(order))
        .where(~F.col("known").eqNullSafe(F.col("before")))
    )
    return (
        changed.withColumn("valid_to", F.lead("received_at").over(order))
        .where("known is not null")
        .select(*OBSERVATION_KEY, F.col("received_at").alias("valid_from"), "valid_to", "known.*")
    )


def as_known_at(versions: DataFrame, moment: str) -> DataFrame:
    """The observations in force at ``moment``, a timestamp."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all observations, stored as ``observation_history``."""
    versions = observation_versions(read_crop_lines(spark, tables_dir), read_corrections(spark, tables_dir))
    return store_table(versions, "observation_history", mode="overwrite")


def current_observations(crop_lines: DataFrame, corrections: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Staging rows, without ids, that hold every observation once, as last reported.

    Repeated lines don't add up, and neither do repeated rainfall rows, of which
    the mean counts. An observation withdrawn, or incomplete in its last report,
    gives no row.
    """
    reports = title_case_columns(observation_reports(crop_lines, corrections, UNITS), UNITS)
    last = F.max(F.struct("received_at", "corrects", "correction_id", *VERSIONED, "live", *UNITS)).alias("report")
    measured = [F.col(f"report.{c}").alias(c) for c in (*UNITS, *VERSIONED)]
    rows = reports.groupBy(*OBSERVATION_KEY).agg(last).where("report.live").select(*OBSERVATION_KEY, *measured)
    rain = (
        land_rainfall(rainfall)
        .where("annual is not null")
        .groupBy(F.col("states").alias("state"), F.col("years").alias("year"))
        .agg((exact_sum("annual") / F.count("annual")).alias("annual_rainfall"))
    )
    return drop_incomplete(rows.join(small_side(rain), ["state", "year"]).select(*STAGING_ORDER))


def current_observation_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging of a warehouse that counts every observation once, stored with its
    dimensions and fact in a database of its own."""
    rows = current_observations(
        read_crop_lines(spark, tables_dir), read_corrections(spark, tables_dir), read_rainfall(spark, tables_dir)
    )
    return store_star(number_staging(rows), CURRENT_DATABASE)


_KEY = ", ".join(OBSERVATION_KEY)


def _reports_sql(table: str, correction_id: str, corrects: int, action: str) -> str:
    return f"""SELECT {title_case_sql('state')} AS state, {title_case_sql('district')} AS district,
      {title_case_sql('crop')} AS crop, {start_year_sql('year')} AS year, {title_case_sql('season')} AS season,
      received_at, {corrects} AS corrects, {correction_id} AS correction_id, area, production, yield,
      {title_case_sql('area_units')} AS area_units, {title_case_sql('production_units')} AS production_units,
      {action} AS live FROM {table}"""


_ALL_REPORTS = f"""{_reports_sql('crop_production', 'NULL', 0, 'true')}
  UNION ALL {_reports_sql('crop_corrections', 'correction_id', 1, "action = 'upsert'")}"""

# DuckDB reference: versions of observations.
OBSERVATION_HISTORY_SQL = f"""
WITH r AS ({_ALL_REPORTS}),
w AS (SELECT *, CASE WHEN live THEN concat_ws('|', 'v', coalesce(area::VARCHAR, '-'), coalesce(production::VARCHAR, '-'),
        coalesce(yield::VARCHAR, '-')) ELSE '' END AS known FROM r
  WHERE state IS NOT NULL AND district IS NOT NULL AND crop IS NOT NULL AND year IS NOT NULL AND season IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY}, received_at ORDER BY corrects DESC, correction_id DESC NULLS LAST,
    area DESC NULLS LAST, production DESC NULLS LAST, yield DESC NULLS LAST) = 1),
c AS (SELECT * FROM w
  QUALIFY known <> coalesce(lag(known) OVER (PARTITION BY {_KEY} ORDER BY received_at), '')),
v AS (SELECT *, lead(received_at) OVER (PARTITION BY {_KEY} ORDER BY received_at) AS valid_to FROM c)
SELECT {_KEY}, received_at AS valid_from, valid_to, area, production, yield FROM v WHERE live
"""

# DuckDB reference: staging that holds every observation once.
CURRENT_OBSERVATION_SQL = f"""
WITH l AS (SELECT * FROM ({_ALL_REPORTS}) r QUALIFY row_number() OVER (PARTITION BY {_KEY}
    ORDER BY received_at DESC, corrects DESC, correction_id DESC NULLS LAST, area DESC NULLS LAST,
    production DESC NULLS LAST, yield DESC NULLS LAST, area_units DESC NULLS LAST, production_units DESC NULLS LAST) = 1),
m AS (SELECT states AS state, years AS year, avg(annual) AS annual_rainfall FROM ({RAINFALL_LANDING_SQL}) r
  WHERE annual IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY {_KEY})::BIGINT AS agri_id, {_KEY}, area_units, production_units, area, production,
  yield, annual_rainfall
FROM l JOIN m USING (state, year)
WHERE live AND district IS NOT NULL AND crop IS NOT NULL AND season IS NOT NULL
  AND area_units IS NOT NULL AND production_units IS NOT NULL
  AND area IS NOT NULL AND production IS NOT NULL AND yield IS NOT NULL AND NOT isnan(area) AND NOT isnan(production)
  AND NOT isnan(yield) AND NOT isnan(annual_rainfall)
"""
