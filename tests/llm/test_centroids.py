"""Tests for k-means with ns-bounds against the standard Lloyd's algorithm."""

import math
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from larder.llm import jobs
from larder.llm.centroids import DistanceBounds, cluster_vectors
from larder.runtime import create_small_df
from tests.llm.corpus import rows_equal


def compute_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def reference_kmeans(rows, num_clusters, num_iterations):
    """Run k-means without pruning; return (ID, cluster, squared distance) rows and the centroids."""
    points = np.array(
        [[math.floor(64 * float(x)) for x in vector] for _, vector in rows], object
    )
    sort_keys = [
        (vec_id is None, sha256(f"1:{vec_id}".encode()).hexdigest())
        for vec_id, _ in rows
    ]
    centroids = points[
        sorted(range(len(rows)), key=lambda n: (sort_keys[n], *points[n]))[
            :num_clusters
        ]
    ]
    for _ in range(num_iterations):
        nearest = compute_squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = points[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    distances = compute_squared_distances(points, centroids)
    return [
        (vec_id, dists.argmin(), dists.min())
        for (vec_id, _), dists in zip(rows, distances)
    ], centroids


def create_vectors_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.repartition(3, "vec_id").selectExpr(
        "*", "'x' AS cluster", "1 AS point", "2 AS x"
    )


@pytest.mark.parametrize("groups", [1, 3, 7])
def test_pruned_assignments_match_brute_force_as_centroids_move(groups):
    rng = np.random.default_rng(groups)
    # Use a small grid so that many points are equidistant from two centroids.
    points = rng.integers(-8, 9, (500, 2))
    history = rng.integers(-8, 9, (1, 7, 2))
    bounds = DistanceBounds.unknown(len(points), groups)
    for _ in range(40):
        bounds.reassign(points, history)
        assert list(bounds.cluster) == list(
            compute_squared_distances(points, history[-1]).argmin(axis=1)
        )
        step = rng.integers(-1, 2, (1, 7, 2)) * (rng.random((1, 7, 1)) < 0.3)
        history = np.vstack([history, history[-1:] + step])
    assert bounds.measured.mean() < 0.6 * 40 * 7


def test_oscillating_centroids_trigger_no_rescan_despite_cumulative_drift():
    points = np.array([[0, 0], [20, 0]])
    initial_centroids = np.array([[0, 0], [20, 0]])
    history = np.array(
        [initial_centroids + [0, 3 * (iteration % 2)] for iteration in range(30)]
    )
    bounds = DistanceBounds.unknown(2, 2)
    for iteration in range(30):
        bounds.reassign(points, history[: iteration + 1])
    assert list(bounds.cluster) == [0, 1] and list(bounds.measured) == [2, 2]


@pytest.mark.parametrize(("clusters", "rounds"), [(20, 4), (3, 0)])
def test_clusters_match_reference_on_edge_cases(spark, clusters, rounds):
    rng = np.random.default_rng(0)
    blobs = rng.normal(rng.normal(size=(6, 3))[rng.integers(0, 6, 400)], 0.05)
    rows = [
        *enumerate(blobs.tolist()),
        *((n, [0.5, -0.5, 0.0]) for n in range(400, 600)),
    ]
    rows += [
        rows[0],
        (1, [9.0, 9.0, -9.0]),
        (None, [0.0, -0.001, 0.0]),
        (-5, [1e4, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [0, 0, math.inf],
    ]
    vectors_df = create_vectors_df(spark, rows + list(enumerate(invalid_vectors, 700)))
    result = cluster_vectors(vectors_df, 3, clusters, rounds)

    members, centroids = reference_kmeans(rows, clusters, rounds)
    assert rows_equal(result.members.drop("measured").collect(), members)
    for row in result.centroids.collect():
        distances = [
            distance for _, cluster, distance in members if cluster == row.cluster
        ]
        assert row[1:] == (list(centroids[row.cluster]), len(distances), sum(distances))
    [(avg_distance_evals,)] = result.members.selectExpr("avg(measured)").collect()
    assert avg_distance_evals <= clusters * (1 + 0.4 * rounds)


def test_large_coordinates_are_exact_when_nearest_distance_fits_int64(spark):
    rng = np.random.default_rng(1)
    centers = np.repeat([[0, 0, 0], [6e13, -6e13, 1], [-6e13, 3e9, 6e13]], 3000, axis=0)
    rows = [*enumerate(rng.normal(centers, 1e6).tolist()), (-1, [3e7, 0.0, 0.0])]
    members, centroids = reference_kmeans(rows, 20, 2)
    assert 2**61 < max(distance for *_, distance in members) < 2**63
    result = cluster_vectors(create_vectors_df(spark, rows), 3, 20, 2)
    assert rows_equal(result.members.drop("measured").collect(), members)
    assert [
        row.centroid for row in sorted(result.centroids.collect())
    ] == centroids.tolist()


def test_int64_overflow_yields_null_distance_and_inertia(spark, tmp_path):
    vectors_df = create_vectors_df(spark, [(1, [1e12]), (2, [0.0]), (3, [-1e12])])
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.centroid_clustering(
        spark, str(tmp_path), dimensions=1, clusters=1, rounds=1
    )
    assert rows_equal(
        result_df.select("vec_id", "distance", "cluster_inertia", "inertia").collect(),
        [(1, None, None, None), (2, 0, None, None), (3, None, None, None)],
    )


def test_handles_few_extreme_vectors_and_empty_input(spark):
    result = cluster_vectors(
        create_vectors_df(spark, [(1, [1e300]), (2, [-1e300])]), 1, 5, 2
    )
    assert sorted(row.centroid for row in result.centroids.collect()) == [
        [-(2**52)],
        [2**52],
    ]
    empty_result = cluster_vectors(create_vectors_df(spark, []), 1, 5, 2)
    assert empty_result.members.collect() == empty_result.centroids.collect() == []


def test_clustering_job_reports_inertias_and_centroid_hashes(spark, medium_data):
    embeddings = pd.read_parquet(f"{medium_data}/embeddings.parquet")
    members, centroids = reference_kmeans(
        list(zip(embeddings.vec_id, embeddings.embedding)), 16, 3
    )
    inertias = np.bincount([row[1] for row in members], [row[2] for row in members])
    hashes = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert rows_equal(
        jobs.centroid_clustering(spark, medium_data).drop("measured").collect(),
        [(*row, inertias[row[1]], inertias.sum(), hashes[row[1]]) for row in members],
    )
