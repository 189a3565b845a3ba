"""Exact k-means on quantized embeddings, using ns-bounds to skip distance computations.

Each vector stores the distance to its assigned centroid and to the nearest other centroid in each
group, along with the iteration in which each was computed. A centroid can have moved closer by at
most the norm of its net displacement since that iteration. This never exceeds the sum of its
per-iteration drifts and is much smaller when it oscillates (Newling and Fleuret, 2016). Groups are
scanned, using integer arithmetic, only when the bounds are inconclusive, so the result is identical
to that of Lloyd's algorithm.

Each iteration is one scan that stages the vectors with their bounds. Vectors are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import INFINITY, assign, clip, named_columns, number
from larder.ml.blocks import as_matrix
from larder.runtime import slice_batches, delete_staged, create_small_df, stage

# Each vector stores one lower bound per centroid group, so its state stays bounded as k grows.
MAX_GROUPS = 16
MAX_DISTANCES_PER_BATCH = 2**22
MAX_COMPONENT_VALUE = 2**52

# Sentinel for squared distances that overflow int64.
_MAX_DISTANCE = 2**63 - 1
# Components are summed as two digits of this many bits, allowing 2^36 vectors without overflow.
_DIGIT_BITS = 26
# Allows for square root rounding error, so a bound never prunes a potential tie.
_SAFETY_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_vectors`.

    `members` has `vec_id`, `cluster`, the squared `distance` to the assigned centroid, and
    `measured`, the number of distances computed for the vector across all iterations. `centroids`
    has one row per `cluster` with its `centroid`, `size` and `inertia` (sum of squared distances).
    """

    members: DataFrame
    centroids: DataFrame


@dataclass
class DistanceBounds:
    """Squared distance bounds, each exact as of the iteration in its `*_round` field.

    `upper` is the distance to the assigned centroid, `cluster`. `lower` has one column per group,
    holding the distance to that group's nearest other centroid. Centroid c belongs to group
    c modulo the number of groups.
    """

    cluster: np.ndarray
    upper: np.ndarray
    upper_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray
    measured: np.ndarray

    @classmethod
    def unknown(cls, num_points: int, num_groups: int) -> DistanceBounds:
        """Create zero-initialized bounds that prune nothing."""
        shapes = (
            num_points,
            num_points,
            num_points,
            (num_points, num_groups),
            (num_points, num_groups),
            num_points,
        )
        return cls(*(np.zeros(shape, np.int64) for shape in shapes))

    def undecided(self, history: np.ndarray) -> np.ndarray:
        """Flag, per point, the groups that may contain a centroid as close as the assigned one."""
        groups = np.arange(self.lower.shape[1])
        displacement = np.linalg.norm(history - history[-1], axis=2)
        max_displacement = np.column_stack(
            [displacement[:, group :: len(groups)].max(axis=1) for group in groups]
        )
        upper_bound = np.sqrt(self.upper) + displacement[self.upper_round, self.cluster]
        return np.sqrt(self.lower) <= _SAFETY_FACTOR * (
            upper_bound[:, None] + max_displacement[self.lower_round, groups]
        )

    def tighten(
        self, points: np.ndarray, history: np.ndarray, mask: np.ndarray
    ) -> None:
        """Recompute stale distances to the assigned centroid for the points in `mask`."""
        stale = mask & (self.upper_round < len(history) - 1)
        self.upper[stale] = _squared_norms(
            points[stale] - history[-1, self.cluster[stale]]
        )
        self.upper_round[stale] = len(history) - 1
        self.measured += stale

    def reassign(self, points: np.ndarray, history: np.ndarray) -> None:
        """Assign each point to its nearest current centroid, breaking ties by lowest index."""
        iteration = len(history) - 1
        num_groups = self.lower.shape[1]
        self.tighten(points, history, self.undecided(history).any(axis=1))
        scan_mask = self.undecided(history)
        unresolved = np.flatnonzero(scan_mask.any(axis=1))
        # If a point is reassigned, the bound for its old centroid's group must cover that centroid.
        scan_mask[unresolved, self.cluster[unresolved] % num_groups] = True

        nearest = np.zeros_like(self.lower)
        second_min = np.zeros_like(self.lower)
        for group, rows in enumerate(map(np.flatnonzero, scan_mask.T)):
            distances = _squared_distances(
                points[rows], history[iteration, group::num_groups]
            )
            self.measured[rows] += distances.shape[1]
            nearest[rows, group] = group + num_groups * distances.argmin(axis=1)
            partitioned = np.partition(
                np.pad(distances, [(0, 0), (0, 1)], constant_values=_MAX_DISTANCE), 1
            )
            self.lower[rows, group], second_min[rows, group] = partitioned[:, :2].T
        self.lower_round[scan_mask] = iteration

        group_distances = np.where(
            scan_mask[unresolved], self.lower[unresolved], _MAX_DISTANCE
        )
        self.upper[unresolved] = group_distances.min(axis=1)
        is_nearest = group_distances == self.upper[unresolved, None]
        self.cluster[unresolved] = np.where(
            is_nearest, nearest[unresolved], _MAX_DISTANCE
        ).min(axis=1)
        assigned_group_index = unresolved, self.cluster[unresolved] % num_groups
        self.lower[assigned_group_index] = second_min[assigned_group_index]


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    num_clusters: int,
    max_iterations: int,
    scale: int = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Cluster rows of `vec_id` and `embedding`, quantizing each component x to floor(scale * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<vec_id>`. Each
    iteration assigns vectors to their nearest centroid, breaking ties by lowest index, and updates
    each non-empty cluster's centroid to the floor of its mean. A final assignment pass follows.

    Vectors are dropped if they are null, do not have length `dimensions`, or contain null or
    non-finite values. Duplicate rows count separately. Rows with a null ID are picked last as
    initial centroids. Fewer vectors than `num_clusters` yield fewer centroids, and empty input
    yields empty output. Components are clipped to +/-2^52. Distances that overflow int64 compare
    as equal and are reported as null, as is an inertia that overflows. Other columns are ignored,
    regardless of name.
    """
    if min(dimensions, num_clusters, scale) < 1 or max_iterations < 0:
        raise ValueError(
            "Dimensions, clusters and scale must be positive, and rounds not negative"
        )
    state_df = _quantize_vectors(vectors_df, dimensions, scale)
    sort_key = F.expr(f"sha2(concat('{int(seed)}:', vec_id), 256)")
    initial_centroids = (
        state_df.orderBy(sort_key.asc_nulls_last(), "point")
        .limit(num_clusters)
        .collect()
    )
    history = [
        np.array([row.point for row in initial_centroids], np.int64).reshape(
            -1, dimensions
        )
    ]

    # For each digit and centroid: the component sums, followed by the member count.
    totals = np.zeros((2, len(initial_centroids), dimensions + 1), np.int64)
    for _ in range(max_iterations):
        state_df = _assign_clusters(state_df, np.array(history), is_last=False)
        totals += _compute_centroid_deltas(state_df, totals.shape)
        history.append(_update_centroids(totals, history[-1]))
        if np.array_equal(*history[-2:]):
            break
    members_df = _assign_clusters(state_df, np.array(history), is_last=True)

    inertia = "IF(count(distance) = count(*), try_sum(distance), NULL)"
    stats_df = members_df.groupBy("cluster").agg(
        *named_columns(size="count(*)", inertia=inertia)
    )
    cluster_stats = {cluster: stats for cluster, *stats in stats_df.collect()}
    return ClusteringResult(
        members_df,
        create_small_df(
            vectors_df.sparkSession,
            [
                (i, centroid, *cluster_stats.get(i, (0, 0)))
                for i, centroid in enumerate(history[-1])
            ],
            "cluster int, centroid array<bigint>, size bigint, inertia bigint",
        ),
    )


def _quantize_vectors(vectors_df: DataFrame, dimensions: int, scale: int) -> DataFrame:
    is_finite = f"coalesce(abs(double(x)) < {INFINITY}, false)"
    quantized = f"floor({clip(f'{number(scale)} * double(x)', -MAX_COMPONENT_VALUE, MAX_COMPONENT_VALUE)})"
    return (
        vectors_df.select("vec_id", "embedding")
        .where(
            f"size(embedding) = {dimensions} AND forall(embedding, x -> {is_finite})"
        )
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            f"transform(embedding, x -> {quantized}) AS point",
        )
    )


def _assign_clusters(
    state_df: DataFrame, history: np.ndarray, is_last: bool
) -> DataFrame:
    """Reassign and stage vectors with their bounds and `previous` cluster, replacing the old state."""
    column_types = {
        "vec_id": "bigint",
        "point": "array<bigint>",
        "previous": "bigint",
    } | {
        name: "array<bigint>" if values.ndim > 1 else "bigint"
        for name, values in vars(DistanceBounds.unknown(0, 0)).items()
    }

    def reassign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, max(1, MAX_DISTANCES_PER_BATCH // max(history.shape[1:]))
        ):
            points = as_matrix(batch["point"])
            if "cluster" in batch.column_names:
                bounds = DistanceBounds(*map(_to_numpy, batch.columns[3:]))
                previous = bounds.cluster.copy()
            else:
                bounds = DistanceBounds.unknown(
                    len(batch), min(history.shape[1], MAX_GROUPS)
                )
                previous = np.full(len(batch), -1)
            bounds.reassign(points, history)
            bounds.tighten(points, history, np.full(len(batch), is_last))
            state_arrays = map(_to_arrow, (previous, *vars(bounds).values()))
            yield pa.record_batch(
                [batch["vec_id"], batch["point"], *state_arrays], list(column_types)
            )

    assigned_df = state_df.mapInArrow(
        reassign_batches, ", ".join(map(" ".join, column_types.items()))
    )
    if is_last:
        distance = f"nullif(upper, {_MAX_DISTANCE}) AS distance"
        assigned_df = assigned_df.selectExpr(
            "vec_id", "int(cluster)", distance, "measured"
        )
    staged_df = stage(assigned_df)
    delete_staged(state_df)
    return staged_df


def _compute_centroid_deltas(state_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Compute the change in each centroid's totals caused by reassigned vectors."""
    changes_df = assign(
        state_df.where("cluster != previous"), point="array_append(point, 1L)"
    ).selectExpr("point", "stack(2, cluster, 1L, previous, -1L) AS (cluster, sign)")
    components_df = changes_df.where("cluster >= 0").selectExpr(
        "*", "posexplode(point) AS (axis, value)"
    )
    high = f"sum(sign * (value >> {_DIGIT_BITS}))"
    low = f"sum(sign * (value & {2**_DIGIT_BITS - 1}))"
    sums = (
        components_df.groupBy("cluster", "axis")
        .agg(*named_columns(high=high, low=low))
        .toArrow()
    )
    clusters, axes, *digits = (column.to_numpy() for column in sums.columns)
    deltas = np.zeros(shape, np.int64)
    deltas[:, clusters, axes] = digits
    return deltas


def _update_centroids(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute cluster means by digit-wise long division. Empty clusters keep their centroid."""
    (high, low), sizes = totals[:, :, :-1], totals[1, :, -1:]
    quotient, remainder = np.divmod(high, np.maximum(sizes, 1))
    means = (quotient << _DIGIT_BITS) + (
        (remainder << _DIGIT_BITS) + low
    ) // np.maximum(sizes, 1)
    return np.where(sizes > 0, means, centroids)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    """Compute squared row norms, saturating at `_MAX_DISTANCE` on int64 overflow.

    Sums just past 2^63 wrap to negative values; a floating-point estimate detects larger overflows.
    """
    exact = np.square(differences).sum(axis=1)
    approx = np.square(differences, dtype=float).sum(axis=1)
    return np.where((exact < 0) | (approx > 1.5 * _MAX_DISTANCE), _MAX_DISTANCE, exact)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    max_abs = max(abs(points).max(initial=0), abs(centroids).max())
    if max_abs > math.isqrt(2**60 // points.shape[1]):
        return np.column_stack(
            [_squared_norms(points - centroid) for centroid in centroids]
        )
    norms = np.square(points).sum(axis=1, keepdims=True) + np.square(centroids).sum(
        axis=1
    )
    return norms - 2 * (points @ centroids.T)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return np.array(
        as_matrix(column) if pa.types.is_list(column.type) else column.to_numpy()
    )


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )
