"""Range joins between items and query limits, expressed as equi-joins to avoid a cross join.

An item matches a query if it is at or below the query's limit on every axis. `axes` maps each item
column to the query column with its upper bound; all are non-null doubles. Columns in `same` must
be equal on both sides. Items and queries are read more than once and share no other column names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from larder.functions.sql import array, assign, named_columns
from larder.operators.joins import LookupTable, join_lookup
from larder.operators.ordering import add_running_totals
from larder.runtime import get_shuffle_partitions


class FenwickRanges:
    """Splits each axis into buckets at the distinct limits and groups them into Fenwick tree ranges.

    Ranges cover 1, 2, 4, ... buckets. Per axis, a limit decomposes into O(log n) whole ranges and
    an item falls in O(log n) ranges. A query shares exactly one range with each matching item.
    """

    def __init__(
        self,
        items: DataFrame,
        limits: DataFrame,
        axes: Mapping[str, str],
        same: Sequence[str] = (),
    ):
        self.keys = [*(f"_span{axis}" for axis in range(len(axes))), *same]
        self._axes = axes
        values = items.selectExpr(
            f"posexplode({array(axes)}) AS (_axis, _value)", "0 AS limits"
        )
        values = values.union(
            limits.selectExpr(f"posexplode({array(axes.values())})", "1")
        )
        distinct_values = values.groupBy("_axis", "_value").agg(
            *named_columns(limits="max(limits)")
        )
        buckets = add_running_totals(
            distinct_values, ["_axis"], ["_value"], ["limits"]
        ).selectExpr(
            "_axis",
            "_value",
            "running_limits - limits AS _span",
            "total_limits AS _pieces",
        )
        self._pieces = LookupTable(buckets, ["_axis", "_value"])

    def item_pieces(self, items: DataFrame) -> DataFrame:
        """Add each item's bucket index on every axis."""
        return self._with_pieces(items, list(self._axes))

    def around(self, bucketed: DataFrame, first_axis: int = 0) -> DataFrame:
        """Explode the output of `item_pieces` into one row per range containing the bucket."""
        return self._expand(bucketed, first_axis, bit=0)

    def below(self, queries: DataFrame, first_axis: int = 0) -> DataFrame:
        """Explode each query into one row per range within its limits.

        Axes before `first_axis` keep the bucket index of the limit itself.
        """
        bucketed = self._with_pieces(queries, list(self._axes.values()))
        return self._expand(bucketed, first_axis, bit=1)

    def _with_pieces(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        for axis, column in enumerate(columns):
            joined = self._pieces.join(assign(df, _axis=str(axis), _value=column))
            renames = {"_span": f"_span{axis}", "_pieces": f"_pieces{axis}"}
            df = joined.drop("_axis", "_value").withColumnsRenamed(renames)
        return df

    def _expand(self, df: DataFrame, first_axis: int, bit: int) -> DataFrame:
        """Replace bucket indices with range ids. `bit` is 0 for items and 1 for limits.

        A limit in bucket q matches the buckets p < q + 1. At the highest bit where the two numbers
        differ, p has a 0 and q + 1 has a 1. That bit and the higher bits identify the shared range.
        """
        for axis in range(first_axis, len(self._axes)):
            bucket = f"_span{axis} + {bit}"
            num_buckets = f"_pieces{axis}"
            exploded = assign(
                df, _bit=f"explode(sequence(0, length(bin({num_buckets})) - 1))"
            )
            range_id = f"shiftleft(shiftright({bucket}, _bit) | 1, _bit)"
            filtered = exploded.where(
                f"getbit({bucket}, _bit) = {bit} AND {range_id} <= {num_buckets}"
            )
            df = assign(filtered, **{f"_span{axis}": range_id}).drop(
                "_bit", num_buckets
            )
        return df


def count_within_limits(
    items: DataFrame, queries: DataFrame, axes: Mapping[str, str]
) -> DataFrame:
    """Add `matches`, the number of items within each query's limits. Queries must be distinct.

    The first axis needs no range expansion: one running total along it serves all queries in a range.
    """
    ranges = FenwickRanges(items, queries, axes)
    bucketed = ranges.item_pieces(items.select(*axes)).drop(*axes)
    bucket_counts = bucketed.groupBy(*bucketed.columns).agg(
        *named_columns(items="count(*)")
    )
    item_ranges = ranges.around(bucket_counts, first_axis=1)
    query_ranges = ranges.below(repartition_queries(queries), first_axis=1)

    events = item_ranges.select(*ranges.keys, "items").union(
        query_ranges.selectExpr(*ranges.keys, "0L")
    )
    per_key = events.groupBy(*ranges.keys).agg(
        *named_columns(items="sum(items)", is_asked="min(items) = 0")
    )
    cumulative = add_running_totals(
        per_key, ranges.keys[1:], ranges.keys[:1], ["items"]
    )
    range_counts = cumulative.where("is_asked").select(*ranges.keys, "running_items")
    per_query = join_lookup(query_ranges, range_counts, ranges.keys).groupBy(
        "_query", *queries.columns
    )
    return per_query.agg(*named_columns(matches="sum(running_items)")).drop("_query")


def repartition_queries(queries: DataFrame) -> DataFrame:
    """Hash-partition queries before they are exploded, so each query's rows stay in one partition."""
    keyed = assign(queries, _query=f"xxhash64({', '.join(queries.columns)})")
    return keyed.repartition(get_shuffle_partitions(queries.sparkSession), "_query")
