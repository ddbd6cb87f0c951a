"""The hand-made warehouse case: delivered CSV files, expected star, and the
checks failing on injected faults. All names and values are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from granary.operators.columns import conform_names
from granary.plans import checks
from granary.plans.landing import land_crops, land_rainfall
from granary.plans.reports import season_ranking
from granary.plans.star import StarTables, build_dimensions, build_fact
from granary.plans.staging import build_source, clean_staging, number_staging
from granary.sources.files import read_csv
from granary.sources.schemas import CROP_CSV_HEADERS, CROP_FILE_SCHEMA, RAINFALL_CSV_HEADERS, RAINFALL_SCHEMA

CROPS = """State,District,Crop,Year,Season,Area,Area Units,Production,Production Units,Yield
NORTH VALE,ASHBY,rice,2001-02,KHARIF,10,hectare,30,tonnes,3.0
north vale,Ashby,RICE,2001-02,kharif,10,Hectare,30,Tonnes,3.0
North Vale,BRENT,wheat,1999-00,Rabi,20,Hectare,50,Tonnes,2.5
South Bay,ASHBY,cotton(LINT),2001-02,Kharif,5,Hectare,40,Bales,8.0
South Bay,Cole,coconut,2001-02,whole year,2,Hectare,1000,Nuts,500.0
South Bay,Cole,rice,2001-02,Kharif,4,Hectare,,Tonnes,0.0
South Bay,Cole,,2001-02,Rabi,1,Hectare,1,Tonnes,1.0
South Bay,Cole,rice,2002-03,Kharif,4,Hectare,8,Tonnes,2.0
East Ridge,Dale,rice,2001-02,Kharif,3,Hectare,9,Tonnes,3.0
North Vale,Ashby,rice,n/a,Kharif,1,Hectare,2,Tonnes,2.0
"""

RAIN = """STATES,YEARS,ANNUAL
NORTH VALE,1999,800.5
NORTH VALE,2001,1000.0
SOUTH BAY,2001,2000.25
SOUTH BAY,2002,
WEST MOOR,2001,500.0
"""

EXPECTED_FACT = [
    (1, 1, 3, 3, 2, 1, 10.0, 30.0, 3.0, 1000.0),
    (2, 1, 3, 3, 2, 1, 10.0, 30.0, 3.0, 1000.0),
    (3, 2, 3, 4, 1, 2, 20.0, 50.0, 2.5, 800.5),
    (4, 3, 1, 2, 2, 1, 5.0, 40.0, 8.0, 2000.25),
    (5, 4, 2, 1, 2, 3, 2.0, 1000.0, 500.0, 2000.25),
]


def _star(spark, folder):
    with open(os.path.join(folder, "crops.csv"), "w") as f:
        f.write(CROPS)
    with open(os.path.join(folder, "rain.csv"), "w") as f:
        f.write(RAIN)
    crop_schema = CROP_FILE_SCHEMA
    crops = read_csv(spark, os.path.join(folder, "crops.csv"), schema=None, infer=False)
    crops = conform_names(crops, CROP_CSV_HEADERS)
    crops = crops.select(*[F.col(f.name).cast(f.dataType) for f in crop_schema.fields])
    rain = conform_names(read_csv(spark, os.path.join(folder, "rain.csv"), infer=False), RAINFALL_CSV_HEADERS)
    rain = rain.select(*[F.col(f.name).cast(f.dataType) for f in RAINFALL_SCHEMA.fields])
    source = build_source(land_crops(crops), land_rainfall(rain))
    staging = number_staging(clean_staging(source))
    dims = build_dimensions(staging, as_of="2024-01-01")
    return source, StarTables(staging, dims, build_fact(staging, dims))


def test_golden_star(spark, scratch_dir):
    source, star = _star(spark, scratch_dir)
    assert source.count() == 8
    assert star.staging.count() == 5
    country = [(r.state, r.district, r.country_id) for r in star.dims["dim_country"].orderBy("country_id").collect()]
    assert country == [("North Vale", "Ashby", 1), ("North Vale", "Brent", 2), ("South Bay", "Ashby", 3), ("South Bay", "Cole", 4)]
    crops = [(r.crop, r.crop_id) for r in star.dims["dim_crop"].orderBy("crop_id").collect()]
    assert crops == [("Coconut", 1), ("Cotton(lint)", 2), ("Rice", 3), ("Wheat", 4)]
    units = [(r.area_units, r.production_units) for r in star.dims["dim_units"].orderBy("units_id").collect()]
    assert units == [("Hectare", "Bales"), ("Hectare", "Nuts"), ("Hectare", "Tonnes")]
    assert [r.year for r in star.dims["dim_year"].orderBy("year_id").collect()] == [1999, 2001]
    assert [r.season for r in star.dims["dim_season"].orderBy("season_id").collect()] == ["Kharif", "Rabi", "Whole Year"]
    assert {str(r.load_date) for r in star.dims["dim_year"].collect()} == {"2024-01-01"}
    fact = [tuple(r) for r in star.fact.orderBy("agri_id").collect()]
    assert fact == EXPECTED_FACT
    ranking = [(r.crop, r.total_production) for r in season_ranking(star.staging).collect()]
    assert ranking == [("Rice", 60.0), ("Cotton(lint)", 40.0)]
    totals = {r.measure: r.target_total for r in checks.control_totals(star).collect()}
    assert totals == {"area": 47.0, "production": 1150.0, "annual_rainfall": 6801.0}
    assert all(r.passed for r in checks.run_checks(star).collect())


def test_checks_catch_faults(spark, scratch_dir):
    _, star = _star(spark, scratch_dir)

    missing = star._replace(fact=star.fact.where(F.col("agri_id") != 3))
    assert [tuple(r) for r in checks.year_count(missing).collect()] == [(5, 4, False)]
    failing_years = [r.year for r in checks.rows_per_year(missing).collect() if not r.passed]
    assert failing_years == [1999]
    failing_crops = [r.crop for r in checks.rows_per_crop(missing).collect() if not r.passed]
    assert failing_crops == ["Wheat"]
    assert {r.passed for r in checks.control_totals(missing).collect()} == {False}
    assert {r.column_name for r in checks.column_values(missing).collect() if not r.passed} == {
        "area_units", "production_units"}

    swapped = star._replace(
        fact=star.fact.withColumn("crop_id", F.when(F.col("agri_id") == 1, 4).otherwise(F.col("crop_id")))
    )
    assert checks.crop_count(swapped).first().passed
    bad = {r.crop: (r.source_count, r.target_count) for r in checks.rows_per_crop(swapped).collect() if not r.passed}
    assert bad == {"Rice": (2, 1), "Wheat": (1, 2)}

    doubled = star.dims["dim_crop"].unionByName(
        star.dims["dim_crop"].where(F.col("crop") == "Rice").withColumn("crop_id", F.lit(5).cast("bigint"))
    )
    dup = star._replace(dims={**star.dims, "dim_crop": doubled})
    assert [(r.crop, r.row_count) for r in checks.crop_duplicates(dup).collect()] == [("Rice", 2)]

    units = star._replace(
        fact=star.fact.withColumn("units_id", F.when(F.col("agri_id") == 4, 3).otherwise(F.col("units_id")))
    )
    mism = {r.column_name: r.mismatches for r in checks.column_values(units).collect()}
    assert mism == {"area_units": 0, "production_units": 1}
    assert checks.units_self_compare(units).first().mismatches == 0

    more = star._replace(
        fact=star.fact.withColumn(
            "production", F.when(F.col("agri_id") == 1, F.col("production") + 1).otherwise(F.col("production"))
        )
    )
    by = {r.measure: (r.source_total, r.target_total, r.passed) for r in checks.control_totals(more).collect()}
    assert by["production"] == (1150.0, 1151.0, False)
    assert by["area"][2] and by["annual_rainfall"][2]

    sample = star._replace(fact=star.fact.where(F.col("agri_id") != 3))
    failed = [r.agri_id for r in checks.sample_records(sample).collect() if not r.passed]
    assert failed == [3]
