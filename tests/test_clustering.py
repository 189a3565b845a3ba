"""Tests for clustering against brute-force references and synthetic clusters."""

import math

import numpy as np
import pandas as pd
import pytest

from larder.functions.sql import deterministic_sum
from larder.ml import blocks
from larder.plans import clusters_sql
from larder.runtime import create_small_df
from tests.support import query_duckdb


def compute_silhouette_scores(points, labels):
    """Compute each point's silhouette score from all pairwise distances."""
    is_member = labels[:, None] == np.unique(labels)
    squared_norms = np.square(points).sum(axis=1)
    one_hot = is_member.astype(float)
    distance_sums = np.zeros(is_member.shape)
    for batch in np.array_split(np.arange(len(points)), len(points) // 8):
        squared_distances = (
            squared_norms[batch, None] + squared_norms - 2 * points[batch] @ points.T
        )
        distance_sums[batch] = np.sqrt(abs(squared_distances)) @ one_hot
    a = distance_sums[is_member] / np.maximum(is_member @ is_member.sum(axis=0) - 1, 1)
    b = np.where(is_member, np.inf, distance_sums / is_member.sum(axis=0)).min(axis=1)
    return np.where(
        is_member @ is_member.sum(axis=0) > 1, (b - a) / np.maximum(a, b), 0
    )


def compute_inertia_and_agreement(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    return (
        np.square(points - centroids[labels]).sum(),
        (squared_distances.argmin(axis=1) == labels).mean(),
    )


def find_best_inertia(points, k, n_init=25):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            squared_distances = (
                np.square(points[:, None] - centroids).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        for _ in range(40):
            labels = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(
            best_inertia,
            np.square(points[:, None] - centroids).sum(axis=2).min(axis=1).sum(),
        )
    return best_inertia


@pytest.fixture(scope="module")
def features(medium_data) -> pd.DataFrame:
    return query_duckdb(medium_data, clusters_sql.FEATURES_WITH_DIFFICULTY).sort_values(
        "recipe_id"
    )


@pytest.fixture(scope="module")
def points(features) -> np.ndarray:
    return features.filter(like="_z").to_numpy()


def test_sums_and_maxima_are_exact_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_ROWS_PER_TASK", 2)
    monkeypatch.setattr(blocks, "NUMBERS_PER_REDUCER", 10)
    row_blocks = blocks.RowBlocks(spark.range(24), "id", "array(id, 1)", 24)
    actual = row_blocks.sum_blocks(
        lambda block: (block.max(axis=0), block.sum(axis=0)), (2,), (2,), maxima=1
    )
    assert np.array_equal(actual, [[23, 1], [276, 24]])

    values = (
        np.random.default_rng(0).normal(0, 10.0 ** (np.arange(500) % 15 - 3)).tolist()
    )
    df = create_small_df(spark, zip(values), "value double")
    totals = {
        df.repartition(n).selectExpr(deterministic_sum("value")).first()[0]
        for n in (1, 3, 7)
    }
    assert list(totals) == [pytest.approx(math.fsum(values), rel=1e-15)]
