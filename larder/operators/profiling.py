"""Table profiling: missing values, distinct counts, constant columns and unmatched join rows."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from larder.functions.sql import (
    INFINITY,
    array,
    named_columns,
    nan_to_null,
    quote_identifier,
    safe_divide,
    text,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

_MISSING_COUNT = "row_count - value_count"
_MISSING_PERCENT = safe_divide(f"100 * ({_MISSING_COUNT})", "row_count")


def get_numeric_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in `without`."""
    return [
        field.name
        for field in df.schema
        if _is_numeric(field) and field.name not in without
    ]


def require_analysable(df: DataFrame) -> None:
    """Raise ValueError if the table is empty or has fewer than two numeric columns."""
    if len(get_numeric_columns(df)) < 2:
        raise ValueError(
            f"At least two numeric columns are needed, but found {df.dtypes}."
        )
    if df.isEmpty():
        raise ValueError("The table to analyse is empty.")


def validate_columns(df: DataFrame) -> DataFrame:
    """Report missing, infinite and constant values per column, plus a table-level validity flag."""

    def build_metrics(field: StructField) -> dict[str, str]:
        infinite_count = f"count_if(abs({quote_identifier(field.name)}) = {INFINITY})"
        return {
            "is_numeric": str(_is_numeric(field)),
            "infinite_count": infinite_count if _is_floating(field) else "0L",
            "is_constant": _is_constant_expr(field),
        }

    return _aggregate_per_column(df, build_metrics).selectExpr(
        "column_name",
        "is_numeric",
        "row_count",
        f"{_MISSING_COUNT} AS missing",
        f"{_MISSING_PERCENT} AS missing_percent",
        "infinite_count",
        "is_constant",
        f"row_count > 0 AND {len(get_numeric_columns(df))} >= 2 AS table_valid",
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    missing_counts = _aggregate_per_column(df, lambda field: {}).select(
        "column_name",
        *named_columns(missing=_MISSING_COUNT, missing_percent=_MISSING_PERCENT),
    )
    return missing_counts.where("missing > 0")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return missing-value statistics and the exact distinct count for each column."""
    column_stats = _aggregate_per_column(
        df, lambda field: {"distinct_count": f"count(DISTINCT {_value(field)})"}
    )
    return column_stats.select(
        "column_name",
        "row_count",
        *named_columns(missing=_MISSING_COUNT, missing_percent=_MISSING_PERCENT),
        "distinct_count",
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog, without shuffling the values."""

    def build_metrics(field: StructField) -> dict[str, str]:
        value = _value(field)
        sketch = (
            f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {SKETCH_BITS})"
        )
        return {
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
            "is_constant": _is_constant_expr(field),
        }

    return _aggregate_per_column(df, build_metrics).drop("row_count")


def count_join_losses(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row summary of the rows an inner join would drop from each side.

    Both sides are counted per join key in one aggregation, so the join itself is never run.
    """
    child_keys = child_df.selectExpr(f"{child_key} AS key", "1 AS child", "0 AS parent")
    parent_keys = parent_df.selectExpr(
        f"{parent_key} AS key", "0 AS child", "1 AS parent"
    )
    key_counts = (
        child_keys.union(parent_keys)
        .groupBy("key")
        .agg(*named_columns(children="sum(child)", parents="sum(parent)"))
    )
    return key_counts.agg(
        *named_columns(
            child_rows="sum(children)",
            parent_rows="sum(parents)",
            orphan_rows="sum(children) FILTER (WHERE parents = 0)",
            orphan_keys="count_if(parents = 0)",
            childless_parents="sum(parents) FILTER (WHERE children = 0)",
        )
    ).fillna(0)


def _aggregate_per_column(
    df: DataFrame, build_metrics: Callable[[StructField], dict[str, str]]
) -> DataFrame:
    """Aggregate all columns in a single scan and return one row of metrics per column."""

    def summary_expr(field: StructField) -> str:
        metrics = {
            "column_name": text(field.name),
            "row_count": "count(*)",
            "value_count": f"count({_value(field)})",
            **build_metrics(field),
        }
        return f"struct({', '.join(f'{expr} AS {name}' for name, expr in metrics.items())})"

    summaries = df.selectExpr(f"{array(map(summary_expr, df.schema))} AS summaries")
    return summaries.selectExpr("inline(summaries)")


def _value(field: StructField) -> str:
    """Return SQL for the column with NaN replaced by null. Adding zero normalises -0.0 to 0.0."""
    column = quote_identifier(field.name)
    return nan_to_null(f"{column} + 0D") if _is_floating(field) else column


def _is_constant_expr(field: StructField) -> str:
    return f"min({_value(field)}) <=> max({_value(field)})"


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)
