"""Exact quantiles that, unlike Spark's `percentile`, never collect a column into a single task.

The quantile p of n values is interpolated linearly at position p * (n - 1) of the sorted values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from larder.functions.sql import (
    array,
    assign,
    finite,
    named_columns,
    number,
    packed_array_literal,
    quote_identifier,
    stack,
    text,
)
from larder.operators.ordering import add_running_totals

MAX_LISTED_VALUES = 20_000
SKETCH_STEPS = 500
ESTIMATE_ACCURACY = 10_000


class _Bracket(NamedTuple):
    """A closed interval around a column's quantile, with at most `size` values strictly inside."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    size: float = math.inf


def compute_column_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column's finite values, or None where there are none.

    Each pass sketches the values in a bracket around each quantile, narrowing it about 100x. A
    final pass counts the remaining values. Millions of rows take two passes and tens of billions
    take four; no pass shuffles the input rows. `rows` should be cheap to rescan.
    """
    brackets = {
        (column, percentile): _Bracket(column)
        for column in columns
        for percentile in percentiles
    }
    while wide_brackets := sorted(
        {b for b in brackets.values() if b.size > MAX_LISTED_VALUES}
    ):
        sketches = _compute_sketches(rows, wide_brackets)
        for (column, percentile), bracket in brackets.items():
            if bracket in sketches:
                brackets[column, percentile] = _narrow_bracket(
                    bracket, percentile, sketches[bracket]
                )
    distributions = _compute_cumulative_counts(
        rows, sorted({b for b in brackets.values() if b.low < b.high})
    )

    def interpolate_quantile(bracket: _Bracket, percentile: int) -> float | None:
        if bracket not in distributions:
            return bracket.low if math.isfinite(bracket.low) else None
        values, cumulative_counts = distributions[bracket]
        lower_rank, upper_rank, weight = _ranks(percentile, int(cumulative_counts[-1]))
        low, high = values[
            np.searchsorted(cumulative_counts, [lower_rank, upper_rank], "right")
        ].tolist()
        return low + (high - low) * weight

    return {
        column: [interpolate_quantile(brackets[column, p], p) for p in percentiles]
        for column in columns
    }


def compute_group_quantiles(
    rows: DataFrame,
    group_keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact quantiles of each group's finite values, one column per `percentiles` key."""
    values = rows.selectExpr(*group_keys, f"{finite(column)} AS value").where(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy(*group_keys, "value").agg(
        *named_columns(copies="count(*)")
    )
    cumulative_counts = add_running_totals(
        value_counts, group_keys, ["value"], ["copies"]
    )

    def quantile_expr(percentile: int) -> str:
        scaled_rank = f"{percentile} * (total_copies - 1)"
        low = f"min(value) FILTER (WHERE running_copies > {scaled_rank} DIV 100)"
        high = (
            f"min(value) FILTER (WHERE running_copies > ({scaled_rank} + 99) DIV 100)"
        )
        return f"{low} + ({high} - {low}) * (max({scaled_rank} % 100) / 100)"

    return cumulative_counts.groupBy(*group_keys).agg(
        *named_columns(**{name: quantile_expr(p) for name, p in percentiles.items()})
    )


def estimate_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles in one pass, with a relative rank error of at most 1/ESTIMATE_ACCURACY."""
    fractions = array(number(percentile / 100) for percentile in percentiles)
    # An all-null row keeps every column in the output for an empty table, without affecting results.
    padded = rows.unionByName(
        rows.sparkSession.range(1).select(), allowMissingColumns=True
    )
    sketch = f"percentile_approx(value, {fractions}, {ESTIMATE_ACCURACY})"
    per_feature = unpivot_features(padded, columns).groupBy("feature")
    sketches = per_feature.agg(*named_columns(value_count="count(value)", marks=sketch))
    exploded = sketches.selectExpr(
        "*", f"posexplode({array(map(str, percentiles))}) AS (mark, percent)"
    )
    return exploded.selectExpr(
        "feature", "percent", "value_count", "marks[mark] AS estimate"
    )


def unpivot_features(
    rows: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot `columns` into `feature` and `value` rows, replacing non-finite values with null."""
    stack_rows = [
        (text(column), f"double({quote_identifier(column)})") for column in columns
    ]
    return assign(
        rows.selectExpr(*id_columns, stack(stack_rows, "feature", "value")),
        value=finite("value"),
    )


def _ranks(percentile: int, count: int) -> tuple[int, int, float]:
    """Return the zero-based ranks around a quantile and the upper rank's interpolation weight."""
    lower_rank, remainder = divmod(percentile * (count - 1), 100)
    return lower_rank, lower_rank + (remainder > 0), remainder / 100


def _unpivot_by_bracket(rows: DataFrame, brackets: Sequence[_Bracket]) -> DataFrame:
    stack_rows = [
        (
            index,
            f"double({quote_identifier(bracket.column)})",
            number(bracket.low),
            number(bracket.high),
        )
        for index, bracket in enumerate(brackets)
    ]
    stacked = rows.selectExpr(stack(stack_rows, "bracket", "value", "low", "high"))
    return stacked.where(f"{finite('value')} IS NOT NULL")


def _compute_sketches(
    rows: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, Row | None]:
    """Compute each bracket's counts and evenly spaced approximate quantiles of its interior."""
    fractions = packed_array_literal(
        step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)
    )
    interior_value = "IF(low < value AND value < high, value, NULL)"
    bracketed = assign(_unpivot_by_bracket(rows, brackets), enclosed=interior_value)
    sketches = bracketed.groupBy("bracket").agg(
        *named_columns(
            total="count(*)",
            before="count_if(value <= low)",
            inside="count(enclosed)",
            highest="max(value)",
            marks=f"percentile_approx(enclosed, {fractions}, {2 * SKETCH_STEPS})",
        )
    )
    return dict.fromkeys(brackets) | {
        brackets[row.bracket]: row for row in sketches.collect()
    }


def _narrow_bracket(bracket: _Bracket, percentile: int, sketch: Row | None) -> _Bracket:
    if sketch is None:
        return bracket._replace(high=bracket.low, size=0)
    lower_rank, upper_rank, _ = _ranks(percentile, sketch.total)
    if lower_rank == sketch.total - 1:
        return _Bracket(bracket.column, sketch.highest, sketch.highest, 0)
    if not sketch.inside:
        return bracket._replace(size=0)
    # The sketch's rank error is at most half a step, so a one-step margin on each side is enough.
    first_step = (
        min(lower_rank - sketch.before, sketch.inside) * SKETCH_STEPS // sketch.inside
        - 1
    )
    last_step = (
        max(upper_rank + 1 - sketch.before, 0) * SKETCH_STEPS // sketch.inside + 2
    )
    return _Bracket(
        bracket.column,
        sketch.marks[first_step] if first_step >= 0 else bracket.low,
        sketch.marks[last_step] if last_step <= SKETCH_STEPS else bracket.high,
        min(
            sketch.inside, sketch.inside * (last_step - first_step + 1) // SKETCH_STEPS
        ),
    )


def _compute_cumulative_counts(
    rows: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, tuple[np.ndarray, np.ndarray]]:
    """Clamp values to each bracket and return the sorted distinct values and cumulative counts."""
    if not brackets:
        return {}
    clamped = assign(
        _unpivot_by_bracket(rows, brackets), value="least(greatest(value, low), high)"
    )
    value_counts = (
        clamped.groupBy("bracket", "value").count().toArrow().sort_by("value")
    )
    bracket_ids, values, counts = (column.to_numpy() for column in value_counts.columns)
    return {
        bracket: (values[bracket_ids == index], counts[bracket_ids == index].cumsum())
        for index, bracket in enumerate(brackets)
    }
