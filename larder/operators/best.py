"""Top-k items within each query's limits. See `limits` for axes, `same` and the matching rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from larder.functions.sql import assign, named_columns
from larder.operators.contenders import (
    GROUP_KEY,
    prune_dominated,
    row_indices_by_group,
    with_group_key,
)
from larder.operators.joins import LookupTable, fits_broadcast, measured
from larder.operators.limits import FenwickRanges, repartition_queries
from larder.runtime import (
    slice_batches,
    materialise,
    stage,
    compute_task_count,
    union_all,
)

# Queries requesting up to USUAL_DEPTH items share the first tier; each subsequent tier multiplies
# the depth (k) by DEPTH_STEP.
USUAL_DEPTH = 256
DEPTH_STEP = 16

_QUERIES_AT_ONCE = 1000
_ANSWERS_AT_ONCE = 500_000
_ITEMS_AT_ONCE = 256
_QUERIES_PER_LANE = 25_000

# Adds a `best` column to the queries: an array of each query's top `wanted` matching items.
_Finder = Callable[[DataFrame], DataFrame]


class ConstrainedTopK:
    """Preprocesses items once to answer any top-k query whose limits appear in `limits`.

    Items are ranked ascending by `order_cols`, which must uniquely identify them. Large columns go
    in `details`, keyed by the last of `order_cols`, and are joined only to the pruned candidates.
    """

    def __init__(
        self,
        items: DataFrame,
        limits: DataFrame,
        axes: Mapping[str, str],
        order_cols: Sequence[str],
        same: Sequence[str] = (),
        details: DataFrame | None = None,
    ):
        payload_cols = [
            column
            for column in items.columns
            if column not in (*order_cols, *same, *axes)
        ]
        item_expr = f"struct({', '.join([*order_cols, *payload_cols])}) AS item"
        self._items = items.selectExpr(*axes, *order_cols, *same, item_expr)
        self._limits = limits
        self._axes = axes
        self._order = order_cols
        self._same = same
        self._details = details
        self._contenders: dict[int, DataFrame] = {}
        self._finders: dict[int, _Finder] = {}

    def answer(self, queries_df: DataFrame, max_k: int) -> DataFrame:
        """Return each distinct query that has matches, with its top `wanted` items in `best`.

        Queries are tiered by the depth they need, so a large request does not slow the others.
        """
        depths = self.prepare(max_k)
        results_df = union_all(
            self._finders[depth](
                queries_df.where(f"wanted > {prev_depth} AND wanted <= {depth}")
            )
            for prev_depth, depth in zip([0, *depths], depths)
        )
        return results_df.where("size(best) > 0")

    def prepare(self, max_k: int) -> list[int]:
        """Prune the items for each tier needed to cover `max_k`, and return the tier depths.

        Only the deepest tier scans all items; the others prune the next deeper tier's candidates.
        """
        reusable_depths = [depth for depth in self._finders if depth >= max_k]
        max_depth = min(
            reusable_depths, default=1 << int(max(max_k, 1) - 1).bit_length()
        )
        tier_depths = (USUAL_DEPTH * DEPTH_STEP**tier for tier in count())
        depths = [*takewhile(lambda depth: depth < max_depth, tier_depths), max_depth]
        items = with_group_key(self._items, self._same)
        for depth in reversed(depths):
            if depth not in self._finders:
                candidates_df = prune_dominated(
                    items, list(self._axes), self._order, depth
                )
                self._finders[depth] = self._finder(
                    self._detailed(candidates_df), depth
                )
                self._contenders[depth] = candidates_df
            items = self._contenders[depth]
        return depths

    def _detailed(self, items: DataFrame) -> DataFrame:
        if self._details is None:
            return items
        join_key = self._order[-1]
        details_df = self._details.join(
            measured(items.select(join_key).distinct()), join_key, "left_semi"
        )
        fields = ", ".join(details_df.drop(join_key).columns)
        joined_df = assign(
            items.join(details_df, join_key), item=f"struct(item.*, {fields})"
        )
        return materialise(joined_df.select(*items.columns))

    def _finder(self, items: DataFrame, depth: int) -> _Finder:
        if fits_broadcast(items):
            return self._by_scan(items, depth)
        largest_group_df = (
            items.groupBy(GROUP_KEY)
            .count()
            .orderBy(F.desc("count"), GROUP_KEY)
            .limit(1)
        )
        if fits_broadcast(
            items.join(F.broadcast(largest_group_df), GROUP_KEY, "left_semi")
        ):
            return self._by_kind(items, depth)
        return self._by_spans(items, depth)

    def _by_scan(self, items: DataFrame, depth: int) -> _Finder:
        """For small candidate sets: broadcast them and scan in rank order, stopping early."""
        ranked = items.toArrow().sort_by([(name, "ascending") for name in self._order])
        costs = np.array([ranked[axis].to_numpy() for axis in self._axes])
        candidate_index = (
            ranked["item"].combine_chunks(),
            costs,
            row_indices_by_group(ranked),
        )
        broadcast_index = items.sparkSession.sparkContext.broadcast(candidate_index)
        limit_cols = list(self._axes.values())

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            *items_and_costs, groups = broadcast_index.value
            for batch in slice_batches(batches, max_queries_per_batch(depth)):
                matches = find_top_matches(
                    batch, limit_cols, *items_and_costs, lambda key: groups.get(key, ())
                )
                yield batch.append_column("best", matches)

        def find_top_k(queries_df: DataFrame) -> DataFrame:
            keyed_df = with_group_key(
                repartition_queries(queries_df).drop("_query"), self._same
            )
            best_field = StructField("best", ArrayType(items.schema["item"].dataType))
            return keyed_df.mapInArrow(
                scan_partition, StructType([*keyed_df.schema, best_field])
            ).drop(GROUP_KEY)

        return find_top_k

    def _by_kind(self, items: DataFrame, depth: int) -> _Finder:
        """For small groups: pack each group's candidates into one row sorted before its queries."""
        axes = list(self._axes)
        limit_cols = list(self._axes.values())
        agg_cols = named_columns(
            _stock=f"sort_array(collect_list(struct(item, {', '.join(axes)})))"
        )
        candidates_df = materialise(items.groupBy(GROUP_KEY).agg(*agg_cols))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                header_rows = np.flatnonzero(batch["_stock"].is_valid()).tolist()
                for header_row, end in zip(
                    [-1, *header_rows], [*header_rows, len(batch)]
                ):
                    if header_row >= 0:
                        candidates = batch["_stock"][header_row].values
                        costs = np.array([candidates.field(axis) for axis in axes])
                        groups = {
                            batch[GROUP_KEY][header_row].as_py(): np.arange(
                                len(candidates)
                            )
                        }
                        candidate_index = candidates.field("item"), costs, groups.get
                    query_batch = batch.drop_columns("_stock")[header_row + 1 : end]
                    for chunk in slice_batches(
                        [query_batch], max_queries_per_batch(depth)
                    ):
                        matches = find_top_matches(chunk, limit_cols, *candidate_index)
                        yield chunk.append_column("best", matches)

        def find_top_k(queries_df: DataFrame) -> DataFrame:
            keyed_df = stage(
                with_group_key(
                    repartition_queries(queries_df).drop("_query"), self._same
                )
            )
            counts_df = (
                keyed_df.groupBy(GROUP_KEY)
                .count()
                .join(candidates_df.select(GROUP_KEY), GROUP_KEY, "left_semi")
            )
            buckets_df = counts_df.select(
                GROUP_KEY, *named_columns(_lanes=f"ceil(count / {_QUERIES_PER_LANE})")
            )
            bucket_lookup = LookupTable(buckets_df, [GROUP_KEY])
            hash_expr = f"xxhash64({', '.join(keyed_df.columns)})"
            salted_df = assign(
                bucket_lookup.join(keyed_df), _lane=f"pmod({hash_expr}, _lanes)"
            )
            replicated_df = assign(
                bucket_lookup.join(candidates_df),
                _lane="explode(sequence(0L, _lanes - 1))",
            )
            spark = queries_df.sparkSession
            num_tasks = compute_task_count(
                spark, keyed_df.count(), _QUERIES_AT_ONCE, _QUERIES_PER_LANE
            )
            sorted_df = (
                salted_df.unionByName(replicated_df, allowMissingColumns=True)
                .repartition(num_tasks, GROUP_KEY, "_lane")
                .sortWithinPartitions(GROUP_KEY, "_lane", F.isnull("_stock"))
                .select(*keyed_df.columns, "_stock")
            )
            best_field = StructField("best", ArrayType(items.schema["item"].dataType))
            return sorted_df.mapInArrow(
                scan_partition, StructType([*keyed_df.schema, best_field])
            ).drop(GROUP_KEY)

        return find_top_k

    def _by_spans(self, items: DataFrame, depth: int) -> _Finder:
        """For large candidate sets: precompute the top k per Fenwick range and merge per query."""
        ranges = FenwickRanges(items, self._limits, self._axes, self._same)
        window_spec = (
            f"PARTITION BY {', '.join(ranges.keys)} ORDER BY {', '.join(self._order)}"
        )
        range_items_df = ranges.around(ranges.item_pieces(items))
        range_items_df = assign(
            range_items_df, place=f"row_number() OVER ({window_spec})"
        )
        top_by_range = range_items_df.where(f"place <= {depth}").groupBy(*ranges.keys)
        lookup = LookupTable(
            top_by_range.agg(*named_columns(listed="sort_array(collect_list(item))")),
            ranges.keys,
        )
        candidates_expr = "flatten(collect_list(slice(listed, 1, int(wanted))))"
        top_k_expr = f"slice(sort_array({candidates_expr}), 1, int(wanted))"

        def find_top_k(queries_df: DataFrame) -> DataFrame:
            by_query = lookup.join(
                ranges.below(repartition_queries(queries_df))
            ).groupBy("_query", *queries_df.columns)
            return by_query.agg(*named_columns(best=top_k_expr)).drop("_query")

        return find_top_k


def max_queries_per_batch(max_k: int) -> int:
    """Return how many queries `find_top_matches` can process at once in bounded memory."""
    return max(1, min(_QUERIES_AT_ONCE, _ANSWERS_AT_ONCE // max_k))


def find_top_matches(
    queries: pa.RecordBatch,
    limit_cols: Sequence[str],
    items: pa.Array,
    costs: np.ndarray,
    get_group_rows: Callable[[str], np.ndarray],
) -> pa.ListArray:
    """For each query, return the top `wanted` ranked items in its group that satisfy its limits.

    A query's scan stops early once it has enough matches or no remaining item can meet its limits.
    """
    limits = np.array([queries[column].to_numpy() for column in limit_cols])
    suffix_min_costs = np.minimum.accumulate(costs[:, ::-1], axis=1)[:, ::-1]
    remaining = queries["wanted"].to_numpy().copy()
    matches = [np.empty((2, 0), int)]
    for group_key, active in row_indices_by_group(pa.table(queries)).items():
        group_rows = get_group_rows(group_key)
        for start in range(0, len(group_rows), _ITEMS_AT_ONCE):
            page = group_rows[start : start + _ITEMS_AT_ONCE]
            can_match = (suffix_min_costs[:, page[:1]] <= limits[:, active]).all(axis=0)
            active = active[can_match & (remaining[active] > 0)]
            if not len(active):
                break
            is_match = (costs[:, None, page] <= limits[:, active, None]).all(axis=0)
            in_top_k = is_match & (
                is_match.cumsum(axis=1, dtype=np.int16) <= remaining[active, None]
            )
            query_idx, page_idx = np.nonzero(in_top_k)
            matches.append(np.array([active[query_idx], page[page_idx]]))
            remaining[active] -= np.bincount(query_idx, minlength=len(active))
    query_idx, item_idx = np.hstack(matches)
    sort_order = np.argsort(query_idx, kind="stable")
    offsets = np.searchsorted(query_idx[sort_order], np.arange(len(queries) + 1))
    return pa.ListArray.from_arrays(offsets, items.take(item_idx[sort_order]))
