"""Structured Streaming jobs over delivered crop files.

Crop files land in a folder as they are delivered; each job reads that folder
as a stream with the declared schema and records its progress in a
checkpoint folder, so a stopped job resumes where it left off.

Two kinds of sink are used:

* Row-preserving jobs (landing, staging upkeep) use Spark's file sink, whose
  commit log makes each micro-batch visible exactly once.
* Stateful jobs keep their state (totals, winners) in the state store and
  write each micro-batch's changed rows through ``foreachBatch`` into a folder
  partitioned by batch id. A replayed batch overwrites its own partition, so
  nothing is counted twice; ``read_latest`` compacts the folder to the current
  value per key. First arrivals, one for nearly every line, are too many for
  the state store: each batch is compared with what such a folder holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from granary.functions.exact import exact_sum_decimal
from granary.operators.aggregates import split_by_shared_hash
from granary.plans.landing import land_crops, quarantine_reason
from granary.plans.maintenance import OBSERVATION_KEY, _MEASURE_FIELDS
from granary.plans.quality import observation_key
from granary.plans.staging import build_source, clean_staging
from granary.sources.schemas import CORRECTIONS_SCHEMA, CROP_FILE_COLUMNS, CROP_LINES_SCHEMA

EPOCH = "batch_id"
# Stored first arrivals: the line, a hash of it, and when and in which file it came.
FIRST_ARRIVALS = ", ".join(
    [f"{f.name} {f.dataType.simpleString()}" for f in CROP_LINES_SCHEMA.fields if f.name in CROP_FILE_COLUMNS]
    + ["line_hash long", "first struct<received_at: timestamp, source_file: string>"]
)


def crop_line_stream(spark: SparkSession, deliveries: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered crop files under ``deliveries`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(CROP_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(deliveries)


def correction_stream(spark: SparkSession, deliveries: str) -> DataFrame:
    """Delivered correction files as a stream."""
    return spark.readStream.schema(CORRECTIONS_SCHEMA).parquet(deliveries)


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def epoch_writer(path: str, partition_cols: Sequence[str] = ()):
    """``foreachBatch`` function writing each micro-batch under
    ``<path>/batch_id=<id>``; a replayed batch replaces its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(EPOCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH, *partition_cols)
            .parquet(path)
        )

    return write


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch per key from an epoch-partitioned folder."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, EPOCH)]
    latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, "v.*")


def land_stream(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Land every delivered line exactly once into Parquet at ``target``."""
    return _run(land_crops(stream).writeStream.format("parquet").option("path", target), checkpoint)


def cleaned_stream(stream: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Staging rows (without ids) of a crop-line stream: landed, joined to the
    fixed rainfall series (a stream-static join) and cleaned."""
    return clean_staging(build_source(land_crops(stream), rainfall))


def staging_upkeep_stream(stream: DataFrame, rainfall: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep staging rows current as crop files arrive."""
    out = cleaned_stream(stream, rainfall).writeStream.format("parquet").option("path", target)
    return _run(out, checkpoint)


def production_totals_stream(stream: DataFrame, rainfall: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Running rows, area and production per state and year.

    Exact decimal partial sums live in the state store, so totals survive
    restarts; each batch writes the groups it changed.
    """
    totals = (
        cleaned_stream(stream, rainfall)
        .groupBy("state", "year")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            exact_sum_decimal("area").alias("total_area"),
            exact_sum_decimal("production").alias("total_production"),
        )
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(epoch_writer(target))
    return _run(writer, checkpoint)


def read_production_totals(spark: SparkSession, target: str) -> DataFrame:
    latest = read_latest(spark, target, ["state", "year"])
    return latest.select(
        "state",
        "year",
        "row_count",
        F.col("total_area").cast("double").alias("total_area"),
        F.col("total_production").cast("double").alias("total_production"),
    )


def quarantine_stream(stream: DataFrame, quarantine: str, valid: str, checkpoint: str) -> StreamingQuery:
    """Tag each line; invalid lines go to ``quarantine``, valid ones to ``valid``."""

    def split(batch: DataFrame, batch_id: int) -> None:
        tagged = quarantine_reason(batch).persist()
        epoch_writer(quarantine)(tagged.where(F.col("reason").isNotNull()), batch_id)
        epoch_writer(valid)(tagged.where(F.col("reason").isNull()).drop("reason"), batch_id)
        tagged.unpersist()

    return _run(stream.writeStream.foreachBatch(split), checkpoint)


def arrival_windows_stream(stream: DataFrame, target: str, checkpoint: str, days: int = 7) -> StreamingQuery:
    """Lines and distinct files per fixed window of arrival time.

    Windows start at the Unix epoch plus whole multiples of ``days``. Files may
    come in any order: every line counts, however late, and the state is one
    entry per window. ``read_complete_windows`` gives the finished ones.
    """
    counts = (
        stream.groupBy(F.window("received_at", f"{days} days"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.collect_set("source_file").alias("_files"),
            F.max("received_at").alias("last_arrival"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "line_count",
            F.size("_files").cast("bigint").alias("file_count"),
            "last_arrival",
        )
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(epoch_writer(target))
    return _run(writer, checkpoint)


def read_complete_windows(spark: SparkSession, target: str, input_ended: bool = False) -> DataFrame:
    """Windows that ended before the latest arrival, and after the end of the
    input also the last one."""
    windows = read_latest(spark, target, ["window_start"])
    latest = windows.agg(F.max("last_arrival")).scalar()
    complete = windows if input_ended else windows.where(F.col("window_end") <= latest)
    return complete.select("window_start", "window_end", "line_count", "file_count")


def earliest_arrivals(rows: DataFrame) -> DataFrame:
    """One row per distinct line of ``rows`` (``FIRST_ARRIVALS``), the one with the
    smallest ``first``. Only lines that may be there more than once are grouped."""
    alone, shared = split_by_shared_hash(rows, "line_hash")
    again = shared.groupBy(*CROP_FILE_COLUMNS, "line_hash").agg(F.min("first").alias("first"))
    return alone.select(*rows.columns).unionByName(again)


def first_arrivals_stream(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Earliest arrival of each distinct line (ten crop-file columns; null
    equals null and NaN equals NaN), ties to the smallest file name.

    The lines stored at ``target`` are what the stream remembers, so memory
    doesn't grow with them. A batch adds lines not seen before, and those that
    arrived earlier than the one stored.
    """

    def add_unseen(batch: DataFrame, batch_id: int) -> None:
        # Negative zero equals zero, so it is kept as zero.
        batch = batch.withColumns({c: F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)) for c in ("area", "production", "yield")})
        arrival = F.struct("received_at", "source_file", F.lit(True).alias("unseen"))
        rows = batch.select(*CROP_FILE_COLUMNS, F.xxhash64(*CROP_FILE_COLUMNS).alias("line_hash"), arrival.alias("first"))
        if batch_id > 0:
            seen = _stored_arrivals(batch.sparkSession, target).where(F.col(EPOCH) < batch_id).drop(EPOCH)
            rows = rows.unionByName(seen.withColumn("first", F.col("first").withField("unseen", F.lit(False))))
        added = earliest_arrivals(rows).where("first.unseen")
        epoch_writer(target)(added.withColumn("first", F.col("first").dropFields("unseen")), batch_id)

    return _run(stream.writeStream.foreachBatch(add_unseen), checkpoint)


def _stored_arrivals(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{FIRST_ARRIVALS}, {EPOCH} long").parquet(target)


def read_first_arrivals(spark: SparkSession, target: str) -> DataFrame:
    rows = earliest_arrivals(_stored_arrivals(spark, target).drop(EPOCH))
    return rows.select(*CROP_FILE_COLUMNS, "first.source_file", "first.received_at")


def correction_winners_stream(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Current winning correction per observation key, in any arrival order.

    A correction replaces the winner only when it is later (then larger id),
    which ``max`` over the struct expresses; replays change nothing.
    """
    keyed = observation_key(stream).na.drop("any", subset=OBSERVATION_KEY)
    winners = keyed.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct("received_at", "correction_id", "action", *_MEASURE_FIELDS)).alias("w")
    )
    writer = winners.writeStream.outputMode("update").foreachBatch(epoch_writer(target))
    return _run(writer, checkpoint)


def read_winners(spark: SparkSession, target: str) -> DataFrame:
    rows = spark.read.parquet(target)
    return rows.groupBy(*OBSERVATION_KEY).agg(F.max("w").alias("w")).select(*OBSERVATION_KEY, "w.*")
