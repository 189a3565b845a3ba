"""Merge-on-read tables that implement upserts by appending changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions.sql import named_columns
from larder.sources.results import ResultStore

BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table partitioned by batch ID, deduplicated on read to the latest row per key.

    The latest row has the highest `newest_by` values, with ties broken by the highest batch ID.
    Upserts are therefore idempotent: a batch can be replayed after a failure at any point.
    """

    results: ResultStore
    name: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    @property
    def folder(self) -> str:
        return f"{self.results.folder}/{self.name}"

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by appending them, without reading or rewriting existing data."""
        df.write.mode("append").parquet(
            f"{self.folder}/{BATCH_ID_COLUMN}={int(batch_id)}"
        )

    def read(self) -> DataFrame:
        changes_df = self.results.spark.read.parquet(self.folder)
        precedence = (
            f"struct({', '.join([*self.newest_by, BATCH_ID_COLUMN])}) AS precedence"
        )
        df = changes_df.selectExpr(
            *self.keys, f"struct(* EXCEPT ({BATCH_ID_COLUMN})) AS row", precedence
        )
        return (
            df.groupBy(*self.keys)
            .agg(*named_columns(row="max_by(row, precedence)"))
            .select("row.*")
        )
