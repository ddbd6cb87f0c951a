"""Readers for delivered files and stored inputs.

Every reader takes its location as an argument. Parquet and CSV readers take a
declared schema so that no inference pass runs and types never drift with the
data; column pruning and filter pushdown reach the scan because nothing here
materialises rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from granary.sources.schemas import (
    CORRECTIONS_SCHEMA,
    CROP_LINES_SCHEMA,
    RAINFALL_SCHEMA,
)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: T.StructType | None = None,
    infer: bool = True,
) -> DataFrame:
    """Read a delimited file (or folder of them) with a header line.

    With ``schema`` the header is checked against it by name
    (``enforceSchema=False``), so a reordered header is rejected instead of
    being read by position. Without a schema, ``infer=True`` runs Spark's
    inference pass and ``infer=False`` reads every column as text.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the session has
    cores (such as one file of one row group) over all cores.

    Large inputs arrive as many splits and pass through unchanged; a small
    one costs a single round-robin shuffle of the columns that are used.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return spread(reader.parquet(path))


def input_path(tables_dir: str, name: str) -> str:
    """Location of an input table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_crop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered crop lines with their source file and arrival time."""
    return read_parquet(spark, input_path(tables_dir, "crop_production"), CROP_LINES_SCHEMA)


def read_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual rainfall series as delivered."""
    return read_parquet(spark, input_path(tables_dir, "rainfall_annual"), RAINFALL_SCHEMA)


def read_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restatements and withdrawals of crop observations."""
    return read_parquet(spark, input_path(tables_dir, "crop_corrections"), CORRECTIONS_SCHEMA)
