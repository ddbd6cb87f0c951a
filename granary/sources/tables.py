"""Table sinks and scans, and a publisher that swaps whole loads in at once.

Plain Parquet tables are not transactional: an overwrite that stops half-way
leaves a half-written table. :class:`TablePublisher` therefore writes every
table of a load to a fresh folder named after the run, and only after all of
them are written publishes them together, with one file. A load that
stops part-way leaves the previous tables untouched and its own folders
unreferenced; rerunning it writes and publishes a complete new set, so
dimension ids and fact ids always come from the same run.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class TableExistsError(RuntimeError):
    """A table to be written exists and overwrite was not asked for."""


def write_table(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Store ``df`` as a managed catalog table; fails if it exists unless
    ``mode`` is ``overwrite`` (or ``append``/``ignore``)."""
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_table_as(
    spark: SparkSession, name: str, query: str, format: str = "parquet", location: str | None = None
) -> DataFrame:
    """``CREATE TABLE name USING format [LOCATION ...] AS query``; returns the
    stored table. Fails if the table exists. With ``location`` the table is
    external and its files live in that (new) folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} USING {format}{where} AS {query}")
    return spark.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The whole named table."""
    return spark.table(name)


def database_location(spark: SparkSession, database: str) -> str:
    """Create ``database`` if needed and return its folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run of a load."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


# Database of tables that a single layer's job stores, apart from full loads.
LAYER_DATABASE = "crop_layers"


MANIFEST = "version long, run_id string, watermark long, name string, paths array<string>, schema string"


class Snapshot(NamedTuple):
    """What one publication left: the folders and schema of every table, and up
    to which arrival time (microseconds since 1970, UTC) lines are loaded."""

    version: int
    watermark: int | None
    tables: dict[str, tuple[list[str], str]]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        paths, schema = self.tables[name]
        return spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*paths)


def latest_snapshot(spark: SparkSession, database: str, root: str | None = None) -> Snapshot:
    """The tables last published in ``database``, all of the same publication.

    Readers that need tables to fit together, such as a fact and its
    dimensions, take them from here: catalog names follow one after the other.
    """
    folder = f"{(root or database_location(spark, database)).rstrip('/')}/_manifests"
    try:
        entries = spark.read.schema(MANIFEST).option("recursiveFileLookup", True).json(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Snapshot(0, None, {})
    last = (
        entries.groupBy("version", "run_id")
        .agg(F.max("watermark").alias("watermark"), F.collect_list(F.struct("name", "paths", "schema")).alias("tables"))
        .orderBy(F.desc("version"), F.desc("run_id"))
        .first()
    )
    if last is None:
        return Snapshot(0, None, {})
    return Snapshot(last.version, last.watermark, {t.name: (t.paths, t["schema"]) for t in last.tables})


class TablePublisher:
    """Write the tables of one run side by side, then publish them together.

    ``stage(name, df)`` writes ``df`` under ``<root>/_runs/<run_id>/<name>``,
    outside any managed table's own folder (which goes when that table is
    dropped), and returns the stored rows, so later steps read the stored layer
    instead of recomputing it. With ``append`` the rows join those published
    before, which are not written again.

    ``publish()`` adds one small file that names the folders of all tables of
    the database. That file appears whole or not at all, so a reader of
    :func:`latest_snapshot` finds all tables old or all new, wherever a run
    stops. It lies in a folder of its run, since Spark clears the folder that it
    writes to, with what another run is writing there. Afterwards each catalog name is pointed at its new folders.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or database_location(spark, database)).rstrip("/")
        self.run_id = run_id or new_run_id()
        self.before = latest_snapshot(spark, database, self.root)
        self.staged: dict[str, tuple[list[str], str]] = {}

    def path_of(self, name: str) -> str:
        return f"{self.root}/_runs/{self.run_id}/{name}"

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None, append: bool = False
    ) -> DataFrame:
        path = self.path_of(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        earlier = self.before.tables[name][0] if append and name in self.before.tables else []
        self.staged[name] = ([*earlier, path], df.schema.json())
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, watermark: int | None = None, whole: bool = False) -> None:
        """Make the staged tables, and ``watermark`` if given, the present ones.
        Other tables stay as they were, unless the staged ones are the ``whole``."""
        watermark = self.before.watermark if watermark is None else watermark
        rows = [
            (self.before.version + 1, self.run_id, watermark, name, paths, schema)
            for name, (paths, schema) in {**({} if whole else self.before.tables), **self.staged}.items()
        ]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").json(f"{self.root}/_manifests/{self.run_id}")
        for name, (paths, _) in self.staged.items():
            self._point_catalog(f"{self.database}.{name}", paths)

    def _point_catalog(self, name: str, paths: list[str]) -> None:
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            kind = "VIEW" if catalog.getTable(name).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {name}")
        if len(paths) == 1:
            catalog.createTable(name, path=paths[0], source="parquet")
        else:
            self.spark.sql(f"CREATE VIEW {name} AS " + " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths))


def store_table(df: DataFrame, name: str, database: str = LAYER_DATABASE, mode: str = "errorifexists") -> DataFrame:
    """Store ``df`` as ``<database>.<name>`` and return the stored table. An
    existing table is refused before anything is written, unless ``mode`` is
    ``overwrite``; it then stays in place until the new rows are complete."""
    spark = df.sparkSession
    publisher = TablePublisher(spark, database)
    if mode != "overwrite" and spark.catalog.tableExists(f"{database}.{name}"):
        raise TableExistsError(f"{database}.{name} exists")
    publisher.stage(name, df)
    publisher.publish()
    return read_table(spark, f"{database}.{name}")
