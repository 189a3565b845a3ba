"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INFINITY = "double('inf')"
SEED = 42


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, also escaping `${name}`, which Spark expands even inside quotes."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def number(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(expressions: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(expressions)})"


def stack(records: Sequence[Sequence[object]], *names: str) -> str:
    """Build a `stack` expression that unpivots each row into one row per record of expressions.

    Grouping the stacked rows by their first column is much faster than one very wide aggregation.
    """
    args = ", ".join(str(expression) for record in records for expression in record)
    return f"stack({len(records)}, {args}) AS ({', '.join(names)})"


def packed_array_literal(values: Iterable[float], element_type: str = "DOUBLE") -> str:
    """Build a large array literal that Spark parses as one string instead of many expressions."""
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS ARRAY<{element_type}>)"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def assign(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Spark would otherwise treat NaN as the largest number."""
    return f"nanvl({value}, NULL)"


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to [low, high], preserving nulls, which `greatest` alone would skip."""
    return (
        f"nvl2({value}, least(greatest({value}, {number(low)}), {number(high)}), NULL)"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if it is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def deterministic_sum(value: str) -> str:
    """Sum doubles so that the result is independent of aggregation order.

    Integer parts sum exactly below 2^53. Fractional parts are summed as two 26-bit integers, which
    preserves 52 fractional bits and cannot overflow for up to 2^37 rows.
    """
    scale = number(2**26)
    fraction = f"nanvl({value} - rint({value}), 0D) * {scale}"
    high = f"bigint(rint({fraction}))"
    low = f"bigint(({fraction} - rint({fraction})) * {scale})"
    return f"(sum(rint({value})) + (sum({high}) + sum({low}) / {scale}) / {scale})"


def number_or_zero(value: str) -> str:
    """Cast a value to double, defaulting to 0 if it is null, NaN or non-numeric."""
    return f"coalesce({nan_to_null(f'try_cast({value} AS DOUBLE)')}, 0D)"


def deterministic_uniform(key: str) -> str:
    """Hash a key to a uniform value in [0, 1) that is stable across retries and reruns."""
    digest = f"md5(concat(string({key}), '-{SEED}'))"
    return f"(bigint(conv(substring({digest}, 1, 8), 16, 10)) / {number(2**32)})"
