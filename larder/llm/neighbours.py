"""Approximate maximum inner product search over an inverted file (IVF) index with adaptive scans.

Vectors are rows of `vec_id` and `embedding`. Rows with a null id are dropped, as are embeddings
that are null, all zero or contain a null or non-finite component. Shorter vectors are zero-padded.
Rows are deduplicated by id, keeping the lexicographically smallest embedding.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import INFINITY, SEED, assign, named_columns
from larder.llm.dimension_scan import (
    SphereTransform,
    VectorBatch,
    top_k_per_query,
    scan,
)
from larder.llm.words import counts_to_offsets
from larder.operators.sampling import sample_uniformly
from larder.runtime import slice_batches, create_small_df, stage

log = logging.getLogger(__name__)

NEIGHBOURS = 20
RECALL = 0.97
MAX_SAMPLE_VALUES = 4_000_000
SAMPLE_ROWS_PER_LIST = 30
LLOYD_STEPS = 10
TEST_QUERIES = 256
VECTORS_PER_CELL = 2_048
QUERIES_PER_LANE = 8_192
ROWS_PER_BATCH = 2_048

_FOUND = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """IVF index storing each vector and its rotated column blocks under its nearest centroid."""

    space: SphereTransform
    centres: np.ndarray
    sizes: np.ndarray
    rows: DataFrame


def build_index(
    vectors: DataFrame, max_sample_values: int = MAX_SAMPLE_VALUES, seed: int = SEED
) -> VectorIndex:
    """Index all vectors, fitting centroids on a sample of at most `max_sample_values` scalars.

    Outliers with more than twice the median dimension count are truncated to the maximum dimension
    of the remaining vectors, so their inner products with those vectors stay exact.
    """
    valid_vectors = stage(_clean_vectors(vectors))
    num_vectors, median_length = valid_vectors.selectExpr(
        "count(*)", "coalesce(median(size(embedding)), 1)"
    ).first()
    lengths = valid_vectors.selectExpr("size(embedding) AS length").where(
        f"length <= {2 * median_length}"
    )
    [(dimensions,)] = lengths.selectExpr("coalesce(max(length), 1)").collect()
    squared_norm = f"aggregate(slice(embedding, 1, {dimensions}), 0D, (sum, x) -> sum + double(x) * x)"
    [(radius,)] = valid_vectors.selectExpr(
        f"coalesce(nullif(sqrt(max({squared_norm})), 0D), 1D)"
    ).collect()
    transform = SphereTransform.random(dimensions, radius, seed)
    sample = sample_uniformly(
        valid_vectors, "vec_id", max(1, max_sample_values // dimensions), num_vectors
    )
    points = transform.stored(transform.matrix(sample.toArrow()["embedding"]))
    num_lists = max(
        1, min(round(math.sqrt(num_vectors) / 2), len(points) // SAMPLE_ROWS_PER_LIST)
    )
    centroids = (
        _fit_centroids(points, num_lists)
        if num_vectors
        else np.zeros((1, dimensions + 1), np.float32)
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ROWS_PER_BATCH):
            rotated = transform.stored(transform.matrix(batch["embedding"]))
            indexed = batch.append_column(
                "list", pa.array(_find_nearest_centroids(rotated, centroids))
            )
            for block_idx, block in enumerate(transform.blocks(rotated)):
                offsets = np.arange(0, block.size + 1, block.shape[1], dtype=np.int32)
                column = pa.ListArray.from_arrays(offsets, block.ravel())
                indexed = indexed.append_column(f"block_{block_idx}", column)
            yield indexed

    block_fields = [
        f"block_{block_idx} array<float>" for block_idx in range(transform.block_count)
    ]
    rows = stage(
        valid_vectors.mapInArrow(
            index_batches, _extend_schema(valid_vectors, "list bigint", *block_fields)
        )
    )
    return VectorIndex(transform, centroids, _count_by_list(rows, len(centroids)), rows)


def search(
    index: VectorIndex, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and exact `score`.

    Matches on the query's own id are excluded, and ties are broken by the smaller id. Each query
    returns `k` rows if that many other vectors exist. The probe count is calibrated on a sample of
    `TEST_QUERIES` queries as the smallest number of lists that achieves the target `recall`.

    The nearest lists are scanned first, and their results set the score threshold for the rest.
    The result is empty if there are no queries or no vectors. Other columns are ignored,
    regardless of their names.
    """
    valid_queries = stage(_clean_vectors(queries))
    routes = stage(
        _routes(
            index,
            valid_queries,
            _estimate_num_probes(index, valid_queries, k, recall),
            k,
        )
    )
    initial_probes = routes.selectExpr(
        "*", "slice(lists, 1, first_wave) AS wave", f"-{INFINITY} AS floor"
    )
    initial_top_k = stage(_rank_top_k(_scan_lists(index, initial_probes, k), k))
    thresholds = initial_top_k.where(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    remaining_probes = assign(
        routes.join(thresholds, "vec_id"),
        wave="slice(lists, first_wave + 1, size(lists))",
    )
    return _rank_top_k(
        initial_top_k.drop("rank").unionByName(_scan_lists(index, remaining_probes, k)),
        k,
    )


def exact_neighbours(
    index: VectorIndex, queries: pa.Table, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the exact top `k` neighbours and their list ids for a few queries by brute force."""
    transform = index.space
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = transform.matrix(queries["embedding"])

    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in slice_batches(batches, ROWS_PER_BATCH):
            scores = query_matrix @ transform.matrix(batch["embedding"]).T
            scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            thresholds = np.sort(scores, axis=1)[:, -min(k, len(batch)), None]
            rows, columns = np.nonzero((scores >= thresholds) & np.isfinite(scores))
            pairs = batch.select(["vec_id", "list"]).take(columns)
            pairs = pairs.append_column("query_id", pa.array(query_ids[rows]))
            pairs = pairs.append_column("score", pa.array(scores[rows, columns]))
            candidates = pa.concat_batches([*top_k, pairs])
            sort_keys = (
                candidates[name].to_numpy() for name in ("query_id", "vec_id", "score")
            )
            top_k = [candidates.take(top_k_per_query(*sort_keys, k)[0])]
        yield from top_k

    schema = "vec_id bigint, list bigint, query_id bigint, score double"
    pairs = index.rows.select("vec_id", "list", "embedding").mapInArrow(
        compute_partition_top_k, schema
    )
    return _rank_top_k(pairs, k, "list")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = f"forall(embedding, x -> x IS NOT NULL AND abs(x) < {INFINITY})"
    valid_vectors = vectors.select("vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_vectors.groupBy(*named_columns(vec_id="bigint(vec_id)")).agg(
        *named_columns(embedding="min(embedding)")
    )


def _extend_schema(rows: DataFrame, *columns: str) -> str:
    return ", ".join([*(f"{name} {dtype}" for name, dtype in rows.dtypes), *columns])


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, math.ceil(len(points) / ROWS_PER_BATCH))
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _fit_centroids(points: np.ndarray, num_lists: int) -> np.ndarray:
    """Run Lloyd's k-means from the first points of the shuffled sample, dropping empty clusters."""
    centroids = points[:num_lists].astype(np.float64)
    for _ in range(LLOYD_STEPS):
        _, labels, counts = np.unique(
            _find_nearest_centroids(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.column_stack([np.bincount(labels, coords) for coords in points.T])
            / counts[:, None]
        )
    return centroids


def _count_by_list(rows: DataFrame, num_lists: int) -> np.ndarray:
    counts = dict(rows.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(num_lists)])


def _probe_order(
    transform: SphereTransform, centroids: np.ndarray, queries: pa.Array
) -> np.ndarray:
    return np.argsort(
        -transform.sought(transform.matrix(queries)) @ centroids.T,
        axis=1,
        kind="stable",
    )


def _estimate_num_probes(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> int:
    sample = sample_uniformly(
        queries, "vec_id", TEST_QUERIES, queries.count()
    ).toArrow()
    sample = sample.sort_by("vec_id")
    ground_truth = exact_neighbours(index, sample, k).toArrow()
    if not len(ground_truth):
        return 1
    probe_ranks = (
        np.argsort(
            _probe_order(index.space, index.centres, sample["embedding"]), axis=1
        )
        + 1
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = probe_ranks[query_indices, ground_truth["list"].to_numpy()]
    num_probes = int(np.quantile(required_probes, recall, method="higher"))
    achieved_recall = np.mean(required_probes <= num_probes)
    log.info(
        "%d of %d lists hold %.3f of the true neighbours",
        num_probes,
        probe_ranks.shape[1],
        achieved_recall,
    )
    return num_probes


def _routes(
    index: VectorIndex, queries: DataFrame, num_probes: int, k: int
) -> DataFrame:
    """Add the `lists` to probe, nearest first, and the first-pass probe count (`first_wave`)."""
    transform = index.space
    centroids = index.centres
    list_sizes = index.sizes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ROWS_PER_BATCH):
            order = _probe_order(transform, centroids, batch["embedding"])
            min_probes = (list_sizes[order].cumsum(axis=1) <= k).sum(axis=1) + 1
            first_pass_counts = np.clip(
                min_probes, math.isqrt(num_probes), len(centroids)
            )
            probe_counts = np.maximum(first_pass_counts, num_probes)
            list_ids = order[np.arange(len(centroids)) < probe_counts[:, None]]
            lists = pa.ListArray.from_arrays(
                counts_to_offsets(probe_counts).astype(np.int32), list_ids
            )
            routed = batch.append_column("lists", lists)
            yield routed.append_column(
                "first_wave", pa.array(first_pass_counts, pa.int32())
            )

    return queries.mapInArrow(
        route_queries, _extend_schema(queries, "lists array<bigint>", "first_wave int")
    )


def _scan_lists(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Scan the lists in each query's `wave` for vectors above its score threshold (`floor`).

    To handle skew, each list's vectors are hashed into `cell` buckets and its queries into `lane`
    buckets, which bounds the number of both in every scan.
    """
    transform = index.space
    probes = queries.selectExpr("vec_id", "embedding", "floor", "explode(wave) AS list")
    query_counts = _count_by_list(probes, len(index.sizes))
    bucket_counts = [
        (
            list_id,
            math.ceil(num_vectors / VECTORS_PER_CELL),
            math.ceil(num_queries / QUERIES_PER_LANE),
        )
        for list_id, (num_vectors, num_queries) in enumerate(
            zip(index.sizes, query_counts)
        )
        if num_vectors and num_queries
    ]

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        bucket_counts_df = create_small_df(
            queries.sparkSession, bucket_counts, "list bigint, cells int, lanes int"
        )
        salted = assign(
            rows.join(F.broadcast(bucket_counts_df), "list"),
            **{salt_col: f"int(pmod(xxhash64(vec_id), {salt_col}s))"},
            **{replica_col: f"explode(sequence(0, {replica_col}s - 1))"},
        )
        return salted.drop("cells", "lanes")

    def scan_group(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            empty_ids = np.zeros(0, np.int64)
            return pa.table(
                {"query_id": empty_ids, "vec_id": empty_ids, "score": np.zeros(0)}
            )
        query_matrix = transform.matrix(query_table["embedding"])
        query_blocks = transform.blocks(transform.sought(query_matrix))
        vector_blocks = [
            vector_table[f"block_{block_idx}"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(vector_table), -1)
            for block_idx in range(transform.block_count)
        ]
        query_batch = VectorBatch(
            query_table["vec_id"].to_numpy(), query_matrix, query_blocks
        )
        vector_batch = VectorBatch(
            vector_table["vec_id"].to_numpy(),
            transform.matrix(vector_table["embedding"]),
            vector_blocks,
        )
        return scan(
            transform, query_batch, query_table["floor"].to_numpy(), vector_batch, k
        )

    group_keys = ["list", "cell", "lane"]
    salted_queries = salt_and_replicate(probes, "lane", "cell")
    salted_vectors = salt_and_replicate(index.rows, "cell", "lane")
    return (
        salted_queries.groupBy(*group_keys)
        .cogroup(salted_vectors.groupBy(*group_keys))
        .applyInArrow(scan_group, _FOUND)
    )


def _rank_top_k(pairs: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return pairs.selectExpr(
        "query_id", rank_expr, "vec_id", "score", *extra_cols
    ).where(f"rank <= {k}")
