"""Document keys and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.sql import assign
from larder.operators.joins import measured
from larder.runtime import ARROW_BATCH_SETTINGS, default_settings, stage

# The text hash disambiguates null or duplicate ids. Rows with the same id and text share a key.
DOC_KEY_EXPR = "struct(bigint(doc_id) AS id, xxhash64(text) AS text_hash)"
DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key `doc` and `text`."""
    return docs.selectExpr(f"{DOC_KEY_EXPR} AS doc", "string(text) AS text")


def stage_text_scan(results: DataFrame) -> DataFrame:
    """Materialize a text scan with `stage`, sending texts to Python in small Arrow batches."""
    with default_settings(results.sparkSession, ARROW_BATCH_SETTINGS):
        return stage(results)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it differs from every lowercased column name."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def rename_conflicting_columns(df: DataFrame, *new_columns: str) -> DataFrame:
    """Add an `input_` prefix to columns whose names conflict with `new_columns`."""
    for column in df.columns:
        if column.lower() in new_columns:
            df = df.withColumnRenamed(
                column, unique_column_name(df, f"input_{column.lower()}")
            )
    return df


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to results with one row per `doc`. Small results avoid shuffling the text."""
    join_key = unique_column_name(docs, "doc")
    keyed_results = measured(results.withColumnRenamed("doc", join_key))
    return (
        assign(docs, **{join_key: DOC_KEY_EXPR})
        .join(keyed_results, join_key, how)
        .drop(join_key)
    )
