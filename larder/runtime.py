"""Spark session setup and runtime utilities shared by all jobs."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.files import FileSystem

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

# With long strings, Spark's default Arrow batches use over 100 MB of off-heap executor memory.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SESSION_SETTINGS = {
    **ARROW_BATCH_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse query plans, and generated code is only fast after JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_SETTINGS_LOCK = Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_STAGING_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("larder")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session.

    Contexts may overlap across threads; a setting is unset when the last one using it exits.
    """
    with _SETTINGS_LOCK:
        managed_keys = [
            k
            for k in settings
            if _SETTING_REF_COUNTS[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _SETTING_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (`spark.checkpoint.dir`).

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not checkpoint_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="larder-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/larder-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, enabling column pruning and size statistics."""
    spark = rows.sparkSession
    staging_path = new_staging_path(spark)
    rows.write.parquet(staging_path)
    staged_df = spark.read.schema(rows.schema).parquet(staging_path)
    _STAGING_PATHS[staged_df] = staging_path
    return staged_df


def stage_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Stage a DataFrame bucketed by `key`, so joins and aggregations on it avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"larder_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    writer = (
        rows.repartition(num_buckets, key)
        .write.format("parquet")
        .bucketBy(num_buckets, key)
    )
    writer.option("path", new_staging_path(spark)).saveAsTable(table_name)
    staged_df = spark.table(table_name)
    # Dropping an external table keeps its files, and the DataFrame retains the bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def delete_staged(*dfs: DataFrame) -> None:
    """Delete the staging directories of DataFrames returned by `stage`; ignore any others."""
    for df in dfs:
        if staging_path := _STAGING_PATHS.pop(df, None):
            FileSystem(df.sparkSession, staging_path).delete(staging_path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot coalesce.

    Uses the session setting, or one partition per core if it is unset in local mode.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def compute_task_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the task count for CPU-bound work: one per core, within the rows-per-task bounds."""
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(rows / min_rows))
    return max(1, parallelism, math.ceil(rows / max_rows))


def compute_training_task_count(rows: int, min_rows: int, max_rows: int) -> int:
    """Return a task count independent of cluster size, for fits sensitive to partitioning.

    Task count and size both grow with the square root of `rows` until tasks reach `max_rows`.
    """
    return max(1, math.ceil(math.sqrt(rows / min_rows)), math.ceil(rows / max_rows))


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a batch DataFrame if it has too few partitions for expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > num_cores:
        return rows
    return rows.repartition(num_cores, key)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as fitted parameters or tuning scores."""
    struct = StructType.fromDDL(schema)
    named_records = [dict(zip(struct.names, record, strict=True)) for record in records]
    table = pa.Table.from_pylist(named_records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches to at most `rows` rows, for work that greatly expands its input."""
    for batch in batches:
        for offset in range(0, len(batch), rows):
            yield batch.slice(offset, rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
