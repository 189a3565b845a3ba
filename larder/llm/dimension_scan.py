"""Top-k scan of a single vector list, with early termination based on partial distances.

Vectors are scaled into the unit ball and mapped onto the sphere by adding one coordinate, so that
a larger inner product means a smaller distance. After a random rotation, the first d of D
dimensions account for about d / D of any squared distance. A candidate is pruned once its partial
distance is significantly too large for the query's current radius (Gao and Long, 2023).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_DIMENSIONS = 16
# Margin of the hypothesis test; at 2.1 it rejects about one true neighbour in a thousand.
SIGNIFICANCE = 2.1
TILE_SIZE = 256
# Above this fraction of active pairs in a tile, a dense matrix product is faster than indexing.
DENSITY_THRESHOLD = 0.05
# Upper bound on the float32 rounding error of a squared distance on the unit sphere.
ROUNDING_TOLERANCE = 1e-4
MAX_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SphereTransform:
    """Maps vectors with norm at most `radius` to rotated points on the unit sphere."""

    radius: float
    rotation: np.ndarray

    @classmethod
    def random(cls, dimensions: int, radius: float, seed: int) -> SphereTransform:
        gaussian = np.random.default_rng(seed).normal(
            size=(dimensions + 1, dimensions + 1)
        )
        return cls(radius, np.linalg.qr(gaussian).Q)

    @property
    def dimensions(self) -> int:
        return len(self.rotation) - 1

    @property
    def block_count(self) -> int:
        return math.ceil(self.dimensions / BLOCK_DIMENSIONS)

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to float64 matrix rows, truncated or zero-padded to `dimensions`."""
        vectors = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        vectors = pc.list_slice(vectors, 0, self.dimensions)
        lengths = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(vectors), self.dimensions))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        return rows

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return (np.column_stack([scaled, extra_coordinate]) @ self.rotation).astype(
            np.float32
        )

    def sought(self, queries: np.ndarray) -> np.ndarray:
        return (queries / _safe_norms(queries)[:, None] @ self.rotation[:-1]).astype(
            np.float32
        )

    def blocks(self, points: np.ndarray) -> list[np.ndarray]:
        column_blocks = np.array_split(points, self.block_count, axis=1)
        return [np.ascontiguousarray(block) for block in column_blocks]

    def squared_distance(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's inner product score to a squared distance on the unit sphere."""
        return 2 - 2 * scores / (_safe_norms(queries) * self.radius)


@dataclass(frozen=True)
class VectorBatch:
    """Ids, original vectors, and the column blocks of their rotated points."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]

    def tile(self, start: int) -> VectorBatch:
        rows = slice(start, start + TILE_SIZE)
        return VectorBatch(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )


def scan(
    transform: SphereTransform,
    queries: VectorBatch,
    min_scores: np.ndarray,
    candidates: VectorBatch,
    k: int,
) -> pa.Table:
    """Return each query's top `k` candidates that reach its minimum score, excluding itself."""
    tile_results = [
        _scan_tile(
            transform,
            queries.tile(start),
            min_scores[start : start + TILE_SIZE].copy(),
            candidates,
            k,
        )
        for start in range(0, len(queries.ids), TILE_SIZE)
    ]
    return pa.concat_tables(tile_results)


def top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's top `k` pairs, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, queries))
    ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) + 1
    return order[ranks <= k], ranks[ranks <= k]


def compute_pruned_distances(
    queries: VectorBatch, squared_radii: np.ndarray, candidates: VectorBatch
) -> np.ndarray:
    """Compute pairwise squared distances block by block, returning infinity for pruned pairs."""
    total_dims = sum(block.shape[1] for block in candidates.blocks)
    scanned_dims = 0
    is_active = queries.ids[:, None] != candidates.ids
    distances = np.zeros(is_active.shape, np.float32)
    for query_block, candidate_block in zip(queries.blocks, candidates.blocks):
        if np.count_nonzero(is_active) > DENSITY_THRESHOLD * is_active.size:
            distances += (query_block**2).sum(axis=1)[:, None] + (
                candidate_block**2
            ).sum(axis=1)
            distances -= 2 * query_block @ candidate_block.T
        else:
            rows, columns = np.nonzero(is_active)
            distances[rows, columns] += (
                (query_block[rows] - candidate_block[columns]) ** 2
            ).sum(axis=1)
        scanned_dims += candidate_block.shape[1]
        bound_factor = min(
            scanned_dims
            / total_dims
            * (1 + SIGNIFICANCE / math.sqrt(scanned_dims)) ** 2,
            1,
        )
        is_active &= (
            distances
            <= (bound_factor * squared_radii + ROUNDING_TOLERANCE).astype(np.float32)[
                :, None
            ]
        )
    return np.where(is_active, distances, np.inf)


def _scan_tile(
    transform: SphereTransform,
    queries: VectorBatch,
    min_scores: np.ndarray,
    candidates: VectorBatch,
    k: int,
) -> pa.Table:
    """Scan one query tile, raising `min_scores` to each k-th best score to shrink the radii."""
    query_indices = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for start in range(0, len(candidates.ids), TILE_SIZE):
        tile = candidates.tile(start)
        squared_radii = transform.squared_distance(queries.originals, min_scores)
        distances = compute_pruned_distances(queries, squared_radii, tile)
        kth_index = min(k, len(tile.ids)) - 1
        cutoffs = (
            np.partition(distances, kth_index, axis=1)[:, kth_index, None]
            + ROUNDING_TOLERANCE
        )
        rows, columns = np.nonzero((distances <= cutoffs) & np.isfinite(distances))
        query_indices = np.append(query_indices, rows)
        ids = np.append(ids, tile.ids[columns])
        scores = np.append(scores, _inner_products(queries, rows, tile, columns))
        top_indices, ranks = top_k_per_query(query_indices, ids, scores, k)
        query_indices = query_indices[top_indices]
        ids = ids[top_indices]
        scores = scores[top_indices]
        np.maximum.at(min_scores, query_indices[ranks == k], scores[ranks == k])
    return pa.table(
        {"query_id": queries.ids[query_indices], "vec_id": ids, "score": scores}
    )


def _inner_products(
    queries: VectorBatch,
    query_indices: np.ndarray,
    candidates: VectorBatch,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing components in order so that equal vectors tie exactly."""
    scores = np.zeros(len(query_indices))
    chunk_size = max(1, MAX_CELLS_PER_BATCH // candidates.originals.shape[1])
    for start in range(0, len(query_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        products = (
            queries.originals[query_indices[chunk]]
            * candidates.originals[candidate_indices[chunk]]
        )
        scores[chunk] = products.cumsum(axis=1)[:, -1]
    return scores


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1)
