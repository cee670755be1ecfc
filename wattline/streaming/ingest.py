"""Pick up newly landed inputs with Structured Streaming and append them to the raw tables.

Both jobs read a folder of Parquet files as a file stream, so every landed file
is processed exactly once per checkpoint: the checkpoint records the files a
micro-batch consumed, and a restart resumes after them.  The ``availableNow``
trigger drains what has landed and stops, which suits a daily schedule.

Each micro-batch is written under its batch id with dynamic partition
overwrite.  If a batch is replayed after a failure (Structured Streaming
replays the last uncommitted batch), it rewrites its own partition instead of
appending a second copy, so results contain every row exactly once.

Energy files must land with all lines of one CSV file in one Parquet file,
because placing the repeated autumn hour needs all of a file's lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import utc_literal
from wattline.plans import energy_load as E
from wattline.plans import weather_load as WL
from wattline.session import materialize
from wattline.sources import weather_responses as W

ENERGY_FILES_SCHEMA = "file_name string, line_no bigint, line string"
RESPONSES_SCHEMA = ("request_id bigint, location_index int, time bigint, time_end bigint, "
                    "step bigint, variables array<array<float>>")
BATCH = "batch_id"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def energy_batch_writer(out_root: str):
    """foreachBatch function: load one micro-batch of landed lines, idempotently."""
    def process(batch: DataFrame, batch_id: int) -> None:
        stamp = utc_literal(dt.datetime.now(dt.timezone.utc))
        parsed = materialize(E.loadable(E.parsed_lines(batch)))
        for feed, columns in E.feed_columns(parsed).items():
            _write_batch(E.wide_rows(parsed, feed, columns, stamp), f"{out_root}/raw/{feed}", batch_id)
        _write_batch(E.long_rows(parsed), f"{out_root}/ingested/energy", batch_id)
        _write_batch(E.quarantine(batch), f"{out_root}/quarantine/energy_lines", batch_id)
    return process


def ingest_energy_files(spark: SparkSession, landing_dir: str, out_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Drain newly landed energy line files into the raw tables, then stop."""
    reader = spark.readStream.schema(ENERGY_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing_dir).writeStream
             .foreachBatch(energy_batch_writer(out_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingested_energy(spark: SparkSession, out_root: str) -> DataFrame:
    """All long-form rows appended by the energy stream so far."""
    return spark.read.parquet(f"{out_root}/ingested/energy").select(*E.LONG_COLUMNS)


def weather_batch_writer(requests: DataFrame, points: DataFrame, out_root: str):
    """foreachBatch function: unpack one micro-batch of responses, idempotently."""
    def process(batch: DataFrame, batch_id: int) -> None:
        loaded_at = dt.datetime.now(dt.timezone.utc)
        wide = materialize(W.unpack_wide(batch, requests, points))
        for resolution, table in WL.RAW_TABLE_BY_RESOLUTION.items():
            _write_batch(WL.raw_weather_rows(wide, resolution, loaded_at),
                         f"{out_root}/raw/{table}", batch_id)
        _write_batch(wide, f"{out_root}/ingested/weather", batch_id)
        _write_batch(W.rejected_responses(batch, requests),
                     f"{out_root}/quarantine/weather_responses", batch_id)
    return process


def ingest_weather_responses(spark: SparkSession, landing_dir: str, requests: DataFrame,
                             points: DataFrame, out_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Drain newly stored weather responses into the raw weather tables, then stop."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing_dir).writeStream
             .foreachBatch(weather_batch_writer(requests, points, out_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingested_weather(spark: SparkSession, out_root: str) -> DataFrame:
    """All rows appended by the weather stream so far."""
    return spark.read.parquet(f"{out_root}/ingested/weather").drop(BATCH)

