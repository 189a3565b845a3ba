"""Tests for the classifiers: held-out accuracy, optimality and model persistence."""

import time
from functools import partial

import numpy as np
import pytest
from larder.ml.training import LabelledDataset, GridSearchResult
from larder.operators.labels import allocate_test_counts, select_model_features
from larder.plans import classifiers
from larder.runtime import run_concurrently


def collect_predictions(model, df):
    return model.predict(df).toPandas().sort_values("recipe_id", ignore_index=True)


@pytest.fixture(scope="module")
def noisy(spark) -> LabelledDataset:
    """Return a dataset with noisy labels, so that decision trees grow deep."""
    df = spark.range(600).selectExpr(
        "id AS recipe_id",
        *(f"double(pmod(hash(id, {n}), 20)) AS x{n}" for n in range(3)),
    )
    target_expr = "int(x0 + x1 + pmod(hash(recipe_id), 14) > 28) AS target"
    return LabelledDataset.of(df.selectExpr("*", target_expr))


def test_tuned_classifiers_meet_minimum_scores_with_and_without_leaky_features(
    spark, medium_data, results
):
    min_f1_by_job = {
        classifiers.baseline_models: 0.85,
        classifiers.leak_free_baseline_models: 0.75,
    }
    runs = [partial(job, spark, medium_data, results.folder) for job in min_f1_by_job]
    for ranking_df, min_f1 in zip(
        run_concurrently(spark, runs), min_f1_by_job.values()
    ):
        scores = ranking_df.toPandas().set_index("model")
        assert sorted(scores.f1_rank) == [1, 2, 3, 4, 5, 6]
        assert scores.f1_score[["Decision Tree", "Random Forest"]].min() >= min_f1
        assert scores.auc_roc.drop("k-NN").min() >= 0.8
    all_features, leak_free_features = (
        set(results.read_json(f"{prefix}models/svm")["filling"]["features"])
        for prefix in ("", "leak_free/")
    )
    assert all_features - leak_free_features == {
        "nutrition_score",
        "affordability_score",
    }


def test_grid_search_selects_first_candidate_on_tie():
    scores = np.array([[0.0, 0.1, 0.1], [0.3, 0.2, 0.1], [0.1, 0.2, 0.3]])
    assert GridSearchResult([{}, {}, {}], scores).best == 1


def test_grid_search_saves_best_model(spark, medium_data, results):
    scores_df = classifiers.logistic_regression_grid_search(
        spark, medium_data, results.folder
    )
    scores = scores_df.toPandas()
    assert list(scores.c) == [0.1, 1, 10, 100]
    assert list(scores.is_best) == list(scores.index == scores.cv_f1.idxmax())
    assert scores.cv_f1.max() >= 0.6
    assert results.has("models/logistic_regression")


@pytest.mark.parametrize("kind", classifiers.BASELINES)
def test_fit_handles_single_class_and_constant_features(spark, kind):
    df = spark.range(30).selectExpr(
        "id AS recipe_id", "1D AS x", "id * 1D AS y", "0 AS target"
    )
    dataset = LabelledDataset.of(df)
    predictions = collect_predictions(kind(dataset).fit(kind.default), dataset.test)
    assert list(predictions.prediction) == [0] * 9
    assert predictions.probability.between(0, 0.5).all()


def test_feature_selection_falls_back_to_first_eight_numeric_columns(spark):
    numeric_exprs = [f"{n} AS x{n}" for n in range(9)]
    other_exprs = ["id AS recipe_id", "1 AS target", "'a' AS name", "2 AS fat"]
    df = spark.range(1).selectExpr(*other_exprs, *numeric_exprs)
    assert select_model_features(df) == ["fat", *(f"x{n}" for n in range(7))]


def test_split_allocation_uses_largest_remainder_with_ties_to_class_zero():
    assert allocate_test_counts({0: 8, 1: 2}) == {0: 2, 1: 1}
    assert allocate_test_counts({0: 5, 1: 5}) == {0: 2, 1: 1}
    assert allocate_test_counts({0: 0, 1: 0}) == {0: 0, 1: 0}
