"""Declared schemas of the delivered inputs.

Reading with a declared schema avoids an inference pass over the data and
keeps column types stable: an inferred crop-year label such as ``2001-02`` can
turn into a timestamp, and a single ``NA`` turns a numeric column into text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of a crop file, in delivery order.
CROP_FILE_COLUMNS = [
    "state",
    "district",
    "crop",
    "year",
    "season",
    "area",
    "area_units",
    "production",
    "production_units",
    "yield",
]

# Headers as written in a delivered crop CSV, mapped to our column names.
CROP_CSV_HEADERS = {
    "State": "state",
    "District": "district",
    "Crop": "crop",
    "Year": "year",
    "Season": "season",
    "Area": "area",
    "Area Units": "area_units",
    "Production": "production",
    "Production Units": "production_units",
    "Yield": "yield",
}

# Headers of the rainfall CSV, mapped to our column names.
RAINFALL_CSV_HEADERS = {"STATES": "states", "YEARS": "years", "ANNUAL": "annual"}

CROP_FILE_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("crop", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("area_units", T.StringType()),
        T.StructField("production", T.DoubleType()),
        T.StructField("production_units", T.StringType()),
        T.StructField("yield", T.DoubleType()),
    ]
)

# Crop lines as the landing reader delivers them: the file's columns plus
# the path of the delivered file and its arrival time.
CROP_LINES_SCHEMA = T.StructType(
    CROP_FILE_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [T.StructField("correction_id", T.LongType())]
    + CROP_FILE_SCHEMA.fields
    + [
        T.StructField("action", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAINFALL_SCHEMA = T.StructType(
    [
        T.StructField("states", T.StringType()),
        T.StructField("years", T.IntegerType()),
        T.StructField("annual", T.DoubleType()),
    ]
)

# The staging table: numbered, cleaned crop lines with their rainfall.
STAGING_COLUMNS = [
    "agri_id",
    "state",
    "district",
    "crop",
    "year",
    "season",
    "area_units",
    "production_units",
    "area",
    "production",
    "yield",
    "annual_rainfall",
]

# Sort order that numbers staging rows; ties are identical rows.
STAGING_ORDER = STAGING_COLUMNS[1:]

MEASURES = ["area", "production", "yield", "annual_rainfall"]
