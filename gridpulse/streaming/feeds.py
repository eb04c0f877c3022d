"""Streaming sources for the reading feed and the job log, and a run helper.

Both feeds arrive as Parquet files in a landing folder; the file source lists
new files on each trigger and records them in the checkpoint, so a restarted
query resumes with the first unprocessed file. ``pattern`` selects which
files of the folder belong to the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridpulse.schemas import MAINTENANCE_LOGS, SENSOR_READINGS


def reading_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading feed as a stream with its declared schema."""
    reader = spark.readStream.schema(SENSOR_READINGS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def job_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The maintenance job log as a stream with its declared schema."""
    reader = spark.readStream.schema(MAINTENANCE_LOGS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop.

    Progress is kept in ``checkpoint``: running again later processes only
    what arrived since.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
