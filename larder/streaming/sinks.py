"""Streaming table sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.runtime import SHUFFLE_PARTITIONS, default_settings, get_shuffle_partitions
from larder.sources.changes import UpsertTable
from larder.sources.results import ResultStore

# Late data is always accepted, so no watermark bounds the state. Keep it on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TableStream(ABC):
    """Base class for streaming `rows` to the table `name`, checkpointed in the same store."""

    rows: DataFrame
    results: ResultStore
    name: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else `availableNow`."""
        writer = (
            self._writer()
            .option("checkpointLocation", f"{self.results.folder}/progress/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        spark = self.results.spark
        shuffle_settings = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
        # A streaming query copies the session's settings when it starts.
        with default_settings(spark, STATE_STORE_SETTINGS | shuffle_settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.read()


class AppendStream(TableStream):
    """An append-only stream written by Spark's Parquet file sink."""

    def read(self) -> DataFrame:
        return self.results.spark.read.schema(self.rows.schema).parquet(self._folder)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self._folder)

    @property
    def _folder(self) -> str:
        return f"{self.results.folder}/{self.name}"


@dataclass(frozen=True)
class UpsertStream(TableStream):
    """A stream that upserts each micro-batch by `keys`, after the optional `finish` transform.

    Spark's checkpoint replays a micro-batch with the same ID and rows, and the upsert is
    idempotent. Together these give exactly-once semantics.
    """

    keys: Sequence[str]
    finish: Callable[[DataFrame, int], DataFrame] | None = None

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self) -> DataStreamWriter:
        def upsert_batch(df: DataFrame, batch_id: int) -> None:
            self._table.upsert(
                self.finish(df, batch_id) if self.finish else df, batch_id
            )

        return self.rows.writeStream.outputMode("update").foreachBatch(upsert_batch)

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.results, self.name, self.keys)
