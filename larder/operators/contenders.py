"""Prune a ranked table to the items that can appear in the top k under some set of limits.

An item is dominated by a higher-ranked item with an equal or lower cost on every axis. If k items
dominate it, any query that matches it also matches them, so it is never in the top k. The remaining
set (the k-skyband) usually grows only polylogarithmically with the table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import assign, named_columns
from larder.runtime import materialise

GROUP_KEY = "_kind"

_BATCHES_PER_CHUNK = 8
_COMPARISON_BLOCK_SIZE = 128
_ROWS_PER_BUCKET = 80_000
_SMALL_CANDIDATE_COUNT = 2_000
_MIN_REDUCTION_FACTOR = 4


def with_group_key(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add GROUP_KEY, a string that uniquely identifies each combination of `group_cols` values."""
    return assign(
        df,
        **{
            GROUP_KEY: (
                f"to_json(struct({', '.join(group_cols)}))" if group_cols else "''"
            )
        },
    )


def row_indices_by_group(table: pa.Table) -> dict[str, np.ndarray]:
    """Map each GROUP_KEY value to its row indices in ascending order."""
    indexed = pa.table({GROUP_KEY: table[GROUP_KEY], "row": np.arange(len(table))})
    groups = indexed.group_by(GROUP_KEY, use_threads=False).aggregate([("row", "list")])
    row_indices = (rows.values.to_numpy() for rows in groups["row_list"])
    return dict(zip(groups[GROUP_KEY].to_pylist(), row_indices))


def prune_dominated(
    items_df: DataFrame, axes: Sequence[str], order_cols: Sequence[str], k: int
) -> DataFrame:
    """Return a materialised subset of the items that includes the k-skyband of every group.

    Each partition is pruned locally. The remaining candidates are then shuffled into bounded-size
    buckets and pruned again, until few remain or a pass no longer reduces them enough. Dominance
    only applies within a group, so each group is colocated in as few chunks and buckets as needed.
    """

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_sorted_chunks(batches, order_cols):
            costs = np.array([chunk[axis].to_numpy() for axis in axes])
            groups = row_indices_by_group(chunk).values()
            skyband_indices = [rows[_k_skyband(costs[:, rows], k)] for rows in groups]
            yield from chunk.take(np.concatenate(skyband_indices)).to_batches()

    def prune(df: DataFrame) -> DataFrame:
        return materialise(
            df.sortWithinPartitions(GROUP_KEY).mapInArrow(
                prune_partition, items_df.schema
            )
        )

    candidates_df = prune(items_df)
    prev_count = math.inf
    salt = F.expr(f"pmod(xxhash64({', '.join(order_cols)}), coalesce(_lanes, 1))")
    while (
        _SMALL_CANDIDATE_COUNT
        < (count := candidates_df.count())
        < prev_count / _MIN_REDUCTION_FACTOR
    ):
        buckets_df = candidates_df.groupBy(GROUP_KEY).agg(
            *named_columns(_lanes=f"ceil(count(*) / {_ROWS_PER_BUCKET})")
        )
        joined_df = candidates_df.join(
            F.broadcast(buckets_df.where("_lanes > 1")), GROUP_KEY, "left"
        )
        candidates_df = prune(
            joined_df.repartition(GROUP_KEY, salt).select(*items_df.columns)
        )
        prev_count = count
    return candidates_df


def iter_sorted_chunks(
    batches: Iterator[pa.RecordBatch], order_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield a partition's rows in bounded-size chunks, each sorted by `order_cols`."""
    while chunk_batches := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield pa.Table.from_batches(chunk_batches).sort_by(
            [(name, "ascending") for name in order_cols]
        )


def _k_skyband(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `costs` columns dominated by fewer than `k` earlier columns."""
    if costs.shape[1] <= k:
        return np.arange(costs.shape[1])
    pending = np.arange(costs.shape[1])
    dominator_counts = np.zeros(costs.shape[1], int)
    skyband = []
    while len(pending):
        block = pending[:_COMPARISON_BLOCK_SIZE, None]
        dominates = block < pending
        for axis_costs in costs:
            dominates &= axis_costs[block] <= axis_costs[pending]
        dominator_counts[pending] += dominates.sum(axis=0, dtype=np.uint8)
        candidates = pending[dominator_counts[pending] < k]
        skyband.append(candidates[candidates <= block[-1]])
        pending = candidates[candidates > block[-1]]
    return np.concatenate(skyband)
