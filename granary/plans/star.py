"""The star schema: dimension and fact specs, and the builders that use them.

A :class:`Dimension` names a table, its natural key and its surrogate id; a
:class:`Star` lists the dimensions of a fact table with its row id and
measures. The builders take staging and the specs, so the same code builds
any star whose members are distinct natural keys of a staging table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.audit import AUDIT_COLUMNS, stamp_audit
from granary.operators.ids import assign_ids
from granary.operators.joins import join_dimension, note_row_count
from granary.sources.session import materialize
from granary.plans.staging import (
    STAGING_SQL,
    clean_staging,
    number_staging,
    source_from_tables,
    staging_rows_from_tables,
)
from granary.sources.schemas import MEASURES
from granary.sources.tables import Snapshot, TablePublisher, latest_snapshot, store_table


@dataclass(frozen=True)
class Dimension:
    name: str
    natural_key: tuple[str, ...]
    id_col: str


@dataclass(frozen=True)
class Star:
    name: str
    row_id: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]

    def dimension(self, name: str) -> Dimension:
        return next(d for d in self.dimensions if d.name == name)


DIM_COUNTRY = Dimension("dim_country", ("state", "district"), "country_id")
DIM_UNITS = Dimension("dim_units", ("area_units", "production_units"), "units_id")
DIM_CROP = Dimension("dim_crop", ("crop",), "crop_id")
DIM_YEAR = Dimension("dim_year", ("year",), "year_id")
DIM_SEASON = Dimension("dim_season", ("season",), "season_id")

# The crop warehouse: fact ids come in this dimension order.
CROP_STAR = Star(
    "fact_agriculture",
    "agri_id",
    (DIM_COUNTRY, DIM_UNITS, DIM_CROP, DIM_YEAR, DIM_SEASON),
    tuple(MEASURES),
)

# Columns of the wide report, in record order.
WIDE_COLUMNS = [
    "agri_id",
    "state",
    "district",
    "crop",
    "year",
    "season",
    "area_units",
    "production_units",
    *MEASURES,
]


def _number_members(
    members: DataFrame, dimension: Dimension, rows: int, as_of: str | dt.date | None
) -> DataFrame:
    key = list(dimension.natural_key)
    numbered = assign_ids(members, dimension.id_col, key, row_count=rows)
    dim = stamp_audit(numbered, as_of).select(*key, *AUDIT_COLUMNS, dimension.id_col)
    return note_row_count(dim, rows)


def build_dimension(
    staging: DataFrame, dimension: Dimension, as_of: str | dt.date | None = None
) -> DataFrame:
    """One member per distinct natural key of ``staging``, with audit dates
    and an id 1..N in ascending key order (strings by code point)."""
    members = staging.select(*dimension.natural_key).distinct()
    return _number_members(members, dimension, members.count(), as_of)


def build_dimensions(
    staging: DataFrame, star: Star = CROP_STAR, as_of: str | dt.date | None = None
) -> dict[str, DataFrame]:
    """All dimensions of ``star`` from one pass over staging.

    One grouping-sets aggregation finds every dimension's members (partial
    aggregation map-side, one shuffle); ``grouping_id`` tells the sets apart,
    so a null key value is never mistaken for a rolled-up column. The member
    sets are as small as the dimensions, and one more job counts them all.
    """
    cols = list(dict.fromkeys(c for d in star.dimensions for c in d.natural_key))

    def gid(d: Dimension) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in d.natural_key)

    members = (
        staging.groupingSets([list(d.natural_key) for d in star.dimensions], *cols)
        .agg(F.grouping_id().alias("_gid"))
        .cache()
    )
    sizes = {r["_gid"]: r["n"] for r in members.groupBy("_gid").agg(F.count(F.lit(1)).alias("n")).collect()}
    dims = {}
    for d in star.dimensions:
        g = gid(d)
        rows = members.where(F.col("_gid") == g).select(*d.natural_key)
        dims[d.name] = _number_members(rows, d, sizes.get(g, 0), as_of)
    return dims


def build_fact(staging: DataFrame, dims: Mapping[str, DataFrame], star: Star = CROP_STAR) -> DataFrame:
    """Each staging row with the id of its member in every dimension.

    The natural-key lookups are inner joins; a dimension within the broadcast
    limit is broadcast after its size is checked, a larger one is joined by
    shuffle. No rows are aggregated.
    """
    fact = staging
    for d in star.dimensions:
        fact = join_dimension(fact, dims[d.name], d.natural_key, [d.id_col])
    return fact.select(star.row_id, *[d.id_col for d in star.dimensions], *star.measures)


def denormalize(
    fact: DataFrame,
    dims: Mapping[str, DataFrame],
    star: Star = CROP_STAR,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Join the fact back to its dimensions by id.

    With ``attributes``, only dimensions owning one of them are joined, so the
    others are never scanned. Returns the fact's columns plus the attributes.
    """
    out = fact
    for d in star.dimensions:
        wanted = [c for c in d.natural_key if attributes is None or c in attributes]
        if wanted:
            out = join_dimension(out, dims[d.name], [d.id_col], wanted)
    return out


def wide_report_of(fact: DataFrame, dims: Mapping[str, DataFrame], star: Star = CROP_STAR) -> DataFrame:
    """The twelve-column crop record rebuilt from the star."""
    return denormalize(fact, dims, star).select(*WIDE_COLUMNS)


class StarTables(NamedTuple):
    staging: DataFrame
    dims: dict[str, DataFrame]
    fact: DataFrame


def star_from_tables(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> StarTables:
    """Staging, dimensions and fact built in one go from the delivered inputs.

    The numbered staging is materialised once by the id operator; dimensions
    and fact read it from there instead of recomputing the cleaning, and the
    fact is stored once too, as a load would, so the checks and reports that
    read it several times do not repeat its five lookups.
    """
    staging = number_staging(clean_staging(source_from_tables(spark, tables_dir)))
    dims = build_dimensions(staging, CROP_STAR, as_of)
    return StarTables(staging, dims, materialize(build_fact(staging, dims), "fact"))


def store_star(staging: DataFrame, database: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Store numbered ``staging`` with the dimensions and the fact built from it
    as one run in ``database``, replacing earlier ones; return stored staging."""
    publisher = TablePublisher(staging.sparkSession, database)
    stored = stage_star(publisher, staging, as_of)
    publisher.publish()
    return stored


def stage_star(publisher: TablePublisher, staging: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Write ``staging`` and all that is built from it, to be published."""
    stored = publisher.stage("staging_agriculture", staging)
    dims = {name: publisher.stage(name, dim) for name, dim in build_dimensions(stored, CROP_STAR, as_of).items()}
    publisher.stage(CROP_STAR.name, build_fact(stored, dims))
    return stored


def stored_star(spark: SparkSession, database: str) -> StarTables:
    """The tables of a finished load, for checks and reports on what is stored.
    All come from the same publication."""
    return star_of(spark, latest_snapshot(spark, database))


def star_of(spark: SparkSession, snapshot: Snapshot) -> StarTables:
    """The staging, dimensions and fact of one publication."""
    dims = {d.name: snapshot.table(spark, d.name) for d in CROP_STAR.dimensions}
    return StarTables(snapshot.table(spark, "staging_agriculture"), dims, snapshot.table(spark, CROP_STAR.name))


def dimensions_from_tables(
    spark: SparkSession, tables_dir: str, as_of: str | dt.date | None = None
) -> dict[str, DataFrame]:
    """The five dimensions built from the delivered inputs, without the fact.

    A dimension's members are the distinct keys of staging's rows, which do
    not depend on ``agri_id``, so this skips the staging numbering sort and
    the fact write that :func:`star_from_tables` pays for. The members and
    their ids are the same as in a full load.
    """
    return build_dimensions(staging_rows_from_tables(spark, tables_dir), CROP_STAR, as_of)


def _store_dimension(spark: SparkSession, tables_dir: str, dimension: Dimension, mode: str) -> DataFrame:
    members = build_dimension(staging_rows_from_tables(spark, tables_dir), dimension)
    return store_table(members, dimension.name, mode=mode)


def dim_country_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The location dimension: distinct state and district pairs, stored as ``dim_country``."""
    return _store_dimension(spark, tables_dir, DIM_COUNTRY, mode)


def dim_crop_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The crop dimension, stored as ``dim_crop``."""
    return _store_dimension(spark, tables_dir, DIM_CROP, mode)


def dim_units_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The units dimension: observed (area unit, production unit) pairs, stored as ``dim_units``."""
    return _store_dimension(spark, tables_dir, DIM_UNITS, mode)


def dim_season_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The season dimension, stored as ``dim_season``."""
    return _store_dimension(spark, tables_dir, DIM_SEASON, mode)


def dim_year_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The year dimension: observed crop years only, stored as ``dim_year``."""
    return _store_dimension(spark, tables_dir, DIM_YEAR, mode)


def fact_load(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The fact table, staging rows with their five dimension ids, stored as
    ``fact_agriculture``."""
    staging = number_staging(staging_rows_from_tables(spark, tables_dir))
    return store_table(build_fact(staging, build_dimensions(staging)), "fact_agriculture", mode=mode)


def wide_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full crop record rebuilt from the fact and its dimensions."""
    star = star_from_tables(spark, tables_dir)
    return wide_report_of(star.fact, star.dims)


def _dimension_sql(d: Dimension) -> str:
    key = ", ".join(d.natural_key)
    return f"""
SELECT {key}, current_date AS load_date, current_date AS tgt_created_date,
       current_date AS tgt_modified_date,
       row_number() OVER (ORDER BY {key})::BIGINT AS {d.id_col}
FROM (SELECT DISTINCT {key} FROM ({STAGING_SQL}) s) m
"""


# DuckDB reference: the five dimensions, dated today.
DIM_COUNTRY_SQL = _dimension_sql(DIM_COUNTRY)
DIM_CROP_SQL = _dimension_sql(DIM_CROP)
DIM_UNITS_SQL = _dimension_sql(DIM_UNITS)
DIM_SEASON_SQL = _dimension_sql(DIM_SEASON)
DIM_YEAR_SQL = _dimension_sql(DIM_YEAR)

# DuckDB reference: the fact table.
FACT_SQL = f"""
WITH s AS ({STAGING_SQL}),
c AS ({DIM_COUNTRY_SQL}), u AS ({DIM_UNITS_SQL}), k AS ({DIM_CROP_SQL}),
y AS ({DIM_YEAR_SQL}), n AS ({DIM_SEASON_SQL})
SELECT s.agri_id, c.country_id, u.units_id, k.crop_id, y.year_id, n.season_id,
       s.area, s.production, s.yield, s.annual_rainfall
FROM s JOIN c USING (state, district) JOIN u USING (area_units, production_units)
JOIN k USING (crop) JOIN y USING (year) JOIN n USING (season)
"""

# DuckDB reference: the crop record rebuilt from fact and dimensions.
WIDE_REPORT_SQL = f"""
WITH f AS ({FACT_SQL}),
c AS ({DIM_COUNTRY_SQL}), u AS ({DIM_UNITS_SQL}), k AS ({DIM_CROP_SQL}),
y AS ({DIM_YEAR_SQL}), n AS ({DIM_SEASON_SQL})
SELECT f.agri_id, c.state, c.district, k.crop, y.year, n.season, u.area_units,
       u.production_units, f.area, f.production, f.yield, f.annual_rainfall
FROM f JOIN c USING (country_id) JOIN u USING (units_id) JOIN k USING (crop_id)
JOIN y USING (year_id) JOIN n USING (season_id)
"""
