"""Streaming readers for source tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from larder.sources.results import ResultStore
from larder.sources.schemas import SCHEMAS
from larder.sources.tables import TableLocations, find_table_path, read_table

REPLAY_BATCHES = 3


def read_folder_stream(
    spark: SparkSession, table: str, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def replay_table(
    results: ResultStore,
    locations: TableLocations,
    table: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a full source table in micro-batches to backfill a streaming job's output.

    A directory with enough Parquet files is read in place. Any other source is first split into
    Parquet files, only once, so that a restarted query sees the same files.
    """
    spark = results.spark
    replay_name = f"replay/{table}"
    df = read_table(spark, locations, table)
    read_in_place = (
        sum(file.endswith(".parquet") for file in df.inputFiles()) >= num_batches
    )
    if not read_in_place and not results.has(replay_name):
        rows_per_file = math.ceil(df.count() / num_batches)
        with results.new_version(replay_name) as path:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    source_dir = (
        results.path(replay_name)
        if results.has(replay_name)
        else find_table_path(spark, locations, table)
    )
    files = spark.read.schema(df.schema).parquet(source_dir).inputFiles()
    return read_folder_stream(
        spark, table, source_dir, max(1, len(files) // num_batches)
    )
