"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, making sure the context uses it.

    The cluster names its shared checkpoint folder in ``spark.checkpoint.dir``;
    Spark applies it when the context starts. When the context has none yet but
    the setting is present, it is applied here. When neither exists (a bare
    session), a ``_checkpoints`` folder under the session's warehouse directory
    is used, which lives on the same shared storage as the managed tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage: readers of the result neither recompute ``df`` nor see
    its rows change if a task is retried.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)
