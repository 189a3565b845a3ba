"""Running totals and row numbers over groups of any size.

A plain window sorts each group in one task. These operators range-partition the rows instead,
sum each partition independently, and then offset it by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.sql import assign, named_columns
from larder.runtime import materialise


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add `running_<column>`, the sum up to and including each row, and `total_<column>`.

    Sums restart for each group in `group_by`, which may be empty. `order_by` must uniquely order
    the rows within a group, and `columns` must be non-null integer columns.
    """
    # Range bounds are sampled, so materialise the partitions to keep both reads consistent.
    partitioned = materialise(
        assign(
            df.repartitionByRange(*group_by, *order_by),
            _group=f"struct({', '.join(group_by) or '0'})",
            _slice="spark_partition_id()",
        )
    )
    partition_window = Window.partitionBy("_group", "_slice")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {c: F.expr(f"sum({c})") for c in columns}
    local_totals = partitioned.withColumns(
        {f"running_{c}": sums[c].over(running_window) for c in columns}
        | {f"total_{c}": sums[c].over(partition_window) for c in columns}
    )
    if partitioned.rdd.getNumPartitions() == 1:
        return local_totals.drop("_group", "_slice")
    offsets = _compute_partition_offsets(partitioned, columns)
    global_totals = assign(
        local_totals.join(F.broadcast(offsets), ["_group", "_slice"], "left"),
        **{f"running_{c}": f"running_{c} + coalesce(_before_{c}, 0)" for c in columns},
        **{f"total_{c}": f"coalesce(_all_{c}, total_{c})" for c in columns},
    )
    return global_totals.drop(*offsets.columns)


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`."""
    numbered = add_running_totals(
        assign(df, one="1L"), group_by, order_by, ["one"]
    ).drop("one")
    return numbered.withColumnsRenamed(
        {"running_one": "position", "total_one": "group_size"}
    )


def _compute_partition_offsets(
    partitioned: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets and overall totals for groups that span multiple partitions.

    Only a partition's first and last groups can cross its boundaries, so the result has at most
    two rows per partition, regardless of the number of groups.
    """
    sums = partitioned.groupBy("_group", "_slice").agg(
        *named_columns(**{c: f"sum({c})" for c in columns})
    )
    window_spec = "PARTITION BY _group ORDER BY _slice"
    offsets = sums.selectExpr(
        "_group",
        "_slice",
        "count(*) OVER (PARTITION BY _group) AS _slices",
        *(f"sum({c}) OVER ({window_spec}) - {c} AS _before_{c}" for c in columns),
        *(f"sum({c}) OVER (PARTITION BY _group) AS _all_{c}" for c in columns),
    )
    return offsets.where("_slices > 1")
