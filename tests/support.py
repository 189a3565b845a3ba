"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each source table in the directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        if (path := Path(data_dir, f"{table}.parquet")).exists():
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path}')")
    return connection


def query_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pandas()


def write_sources(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write source tables to Parquet from row dictionaries, filling omitted columns with null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(
        result_df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows rather than {len(expected)}"
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: repr([row[name] for name in sort_columns]),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            _same(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"


def compute_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by brute force as the share of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def compute_f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    return float(
        2 * np.sum(labels * predictions) / max(np.sum(labels) + np.sum(predictions), 1)
    )


def _same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10)
    return actual == expected
