"""Streams of landed provider batches.

Landed batches are Parquet files dropped into a landing folder. Streams read
them with the declared landing schema (no inference), optionally a file-name
filter, and a cap on files per micro-batch so a backlog is split into
bounded micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from obsmart.schemas import LANDED_SCHEMA


def landed_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``landing_dir``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input and stop; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
