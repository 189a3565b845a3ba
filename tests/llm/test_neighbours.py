"""Tests for nearest-neighbour vector search against brute force."""

import numpy as np
import pytest

from larder.llm import neighbours
from larder.llm.dimension_scan import (
    SphereTransform,
    VectorBatch,
    compute_pruned_distances,
)
from larder.runtime import create_small_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]


def run_neighbour_search(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = df.selectExpr("*", "'x' AS list", "'x' AS score")
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where("vec_id % 20 = 0")
    )
    return result_df.toPandas().sort_values(["query_id", "rank"])


def test_recall_with_varying_norms_and_one_third_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_CELL", 300)
    monkeypatch.setattr(neighbours, "QUERIES_PER_LANE", 60)
    monkeypatch.setattr(neighbours, "TEST_QUERIES", 60)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    points = (points + rng.normal(size=points.shape)) * rng.uniform(0.5, 2, (3000, 1))
    points[::3] = points[0]
    points = points.astype(np.float32).astype(float)
    results = run_neighbour_search(
        spark, list(enumerate([*points.tolist(), *INVALID_VECTORS]))
    )

    assert list(results["rank"]) == list(range(1, 21)) * 150
    hits = 0
    for query_id, matches in results.groupby("query_id"):
        scores = (points * points[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        exact_ranking = np.argsort(-scores, kind="stable")
        assert list(matches.score) == list(scores[matches.vec_id])
        assert list(matches.vec_id) == list(
            exact_ranking[np.isin(exact_ranking, matches.vec_id)]
        )
        hits += matches.vec_id.isin(exact_ranking[:20]).sum()
    assert hits / len(results) >= 0.93


def test_small_index_returns_all_candidates_and_ignores_invalid_vectors(spark):
    rows = [
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (2, [0.0, 1.0, 5.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *zip(range(20, 200, 20), INVALID_VECTORS)]
    assert run_neighbour_search(spark, rows).values.tolist() == [
        [0, 1, 2, 2],
        [0, 2, 3, 2],
        [0, 3, 1, -3],
    ]


def test_oversized_vector_is_found_without_setting_index_dimensions(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0] * 50_000)]
    assert run_neighbour_search(spark, rows).values.tolist() == [
        [0, 1, 3, 3],
        [0, 2, 2, 2],
        [0, 3, 1, 1],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert run_neighbour_search(spark, rows).empty


def test_prunes_distant_vectors_before_scanning_all_dimensions():
    rng = np.random.default_rng(1)
    transform = SphereTransform.random(128, 1.0, 1)
    points = rng.normal(size=(200, 128))
    points[:5] = points[0] + 0.2 * rng.normal(size=(5, 128))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query = VectorBatch(
        np.array([-1]), points[:1], transform.blocks(transform.sought(points[:1]))
    )
    blocks = transform.blocks(transform.stored(points))
    # Later blocks omit the distant rows, so reading one that should have been pruned would fail.
    candidates = VectorBatch(
        np.arange(200), points, blocks[:2] + [block[:5] for block in blocks[2:]]
    )
    [distances] = compute_pruned_distances(query, np.array([0.2]), candidates)
    assert np.allclose(distances[:5], 2 - 2 * points[:5] @ points[0], atol=1e-5)
    assert np.isinf(distances[5:]).all()
