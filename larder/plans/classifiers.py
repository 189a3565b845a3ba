"""Tune, train and rank six classifiers that identify high-quality affordable recipes."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import assign, named_columns, text
from larder.ml.bayes import NaiveBayes
from larder.ml.forest import BranchedForest
from larder.ml.knn import NearestNeighbours
from larder.ml.logistic import LogisticRegression
from larder.ml.svm import SupportVectorMachine
from larder.ml.training import LabelledDataset, Learner, Model, GridSearchResult, tune
from larder.ml.trees import DecisionTree, TreeModel
from larder.operators import labels, metrics
from larder.plans.examples import compute_class_balance, load_examples
from larder.runtime import run_concurrently, create_small_df, union_all
from larder.sources.results import ResultStore
from larder.sources.tables import TableLocations

log = logging.getLogger(__name__)

T = TypeVar("T")

BASELINES = (
    DecisionTree,
    NaiveBayes,
    LogisticRegression,
    NearestNeighbours,
    BranchedForest,
    SupportVectorMachine,
)
# Searching this fraction of the exact search radius gives about 98% neighbour recall.
APPROX_RADIUS_FACTOR = 0.6

_PREDICTION_COLUMNS = ("probability", "prediction")


def train_baselines(
    examples: LabelledDataset,
    results: ResultStore,
    learners: Sequence[type[Learner]] = BASELINES,
) -> DataFrame:
    """Tune, fit, save, evaluate and rank the models. Learners that fail are logged and skipped."""
    results.report(
        "classes",
        train=compute_class_balance(examples.train_sizes),
        test=compute_class_balance(examples.test_sizes),
    )

    def train(learner: Learner) -> tuple[DataFrame, tuple]:
        model, search = tune(learner)
        summary = search.summary()
        results.report(f"tuning/{get_result_name(learner.name)}", **summary)
        cv_row = (
            learner.name,
            examples.train_count,
            summary["cv_mean"],
            summary["cv_std"],
        )
        return (
            save_model_and_predictions(model, learner.name, examples, results),
            cv_row,
        )

    outputs = train_concurrently(
        results, {cls.name: partial(train, cls(examples)) for cls in learners}
    )
    predictions, cv_rows = zip(*outputs)
    cv_df = create_small_df(
        results.spark,
        cv_rows,
        "model string, train_rows bigint, cv_mean double, cv_std double",
    )
    metrics_df = metrics.compute_model_metrics(union_all(predictions)).join(
        cv_df, "model"
    )
    columns = [
        "model",
        "train_rows",
        "test_rows",
        *metrics.METRICS,
        "cv_mean",
        "cv_std",
    ]
    return results.write(
        "baseline_metrics", metrics.add_f1_rank(metrics_df.select(*columns))
    )


def train_concurrently(
    results: ResultStore, tasks: Mapping[str, Callable[[], T]]
) -> list[T]:
    """Run named training tasks concurrently. Report failures and raise only if all tasks fail."""

    def try_train(name: str) -> T | None:
        try:
            return tasks[name]()
        except Exception as error:
            log.exception("%s could not be trained and is skipped.", name)
            results.report(f"skipped/{get_result_name(name)}", error=str(error))
            return None

    outputs = run_concurrently(
        results.spark, [partial(try_train, name) for name in tasks]
    )
    successful_outputs = [output for output in outputs if output is not None]
    if not successful_outputs:
        raise RuntimeError(f"None of {list(tasks)} could be trained; see the log.")
    return successful_outputs


def save_model_and_predictions(
    model: Model, name: str, examples: LabelledDataset, results: ResultStore
) -> DataFrame:
    """Save a model and its test set predictions, and return the predictions."""
    model.save(results, f"models/{get_result_name(name)}")
    return save_predictions(model, name, examples, results)


def save_predictions(
    model: Model, name: str, examples: LabelledDataset, results: ResultStore
) -> DataFrame:
    """Save and return a model's test set predictions."""
    predictions = model.predict(examples.test).selectExpr(
        f"{text(name)} AS model", "recipe_id", "target AS label", *_PREDICTION_COLUMNS
    )
    return results.write(f"predictions/{get_result_name(name)}", predictions)


def get_result_name(model_name: str) -> str:
    """Return the snake_case model name used in result paths, such as `random_forest`."""
    return re.sub(r"\W+", "_", model_name.lower())


def baseline_models(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Tune, train, evaluate and rank the six classifiers."""
    return train_baselines(load_examples(spark, data), ResultStore(spark, results_dir))


def leak_free_baseline_models(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Rank the six classifiers, excluding the two label-defining scores to avoid target leakage.

    All output is saved under `leak_free`, alongside the results of `baseline_models`.
    """
    results = ResultStore(spark, f"{ResultStore(spark, results_dir).folder}/leak_free")
    features = [
        name for name in labels.MODEL_FEATURES if name not in labels.LABEL_SCORES
    ]
    results.report("features", features=features)
    return train_baselines(load_examples(spark, data, features), results)


def decision_tree_grid_search(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Cross-validate 90 decision tree parameter combinations and save the best model."""
    search = _search_and_refit(DecisionTree, spark, data, results_dir)
    return _scores(
        spark, search, "criterion string, max_depth int, min_leaf int, min_split int"
    )


def logistic_regression_grid_search(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Cross-validate four regularisation strengths and save the best logistic regression model."""
    search = _search_and_refit(LogisticRegression, spark, data, results_dir)
    indexed_grid = [
        {"setting": index, **params} for index, params in enumerate(search.grid, 1)
    ]
    return _scores(
        spark,
        GridSearchResult(indexed_grid, search.fold_scores),
        "setting int, c double",
    )


def knn_grid_search(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Cross-validate 20 k-NN parameter combinations and flag the best."""
    search = GridSearchResult.run(NearestNeighbours(load_examples(spark, data)))
    return _scores(spark, search, "metric string, k int, weighting string")


def decision_tree_classifier(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Classify the test recipes with a decision tree of depth 5."""
    return _train_and_predict(DecisionTree, spark, data, results_dir)


def decision_tree_rules(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Extract one rule per leaf from the saved decision tree and evaluate each on the test set.

    If no saved tree exists, train one of depth 5 first.
    """
    examples = load_examples(spark, data)
    results = ResultStore(spark, results_dir)
    model_path = f"models/{get_result_name(DecisionTree.name)}"
    if not results.has(model_path):
        DecisionTree(examples).fit(DecisionTree.default).save(results, model_path)
    model = TreeModel.load(results, model_path)
    aggregations = named_columns(test_rows="count(*)", test_positives="sum(target)")
    leaf_counts_df = model.place(examples.test).groupBy("leaf").agg(*aggregations)
    return results.write(
        "tree_rules", model.rules().join(leaf_counts_df, "leaf", "left").fillna(0)
    )


def naive_bayes_classifier(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Classify the test recipes with Gaussian naive Bayes."""
    return _train_and_predict(NaiveBayes, spark, data, results_dir)


def logistic_regression_classifier(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Classify the test recipes with L2-regularised logistic regression."""
    return _train_and_predict(LogisticRegression, spark, data, results_dir)


def logistic_regression_effects(
    spark: SparkSession, data: TableLocations, c: float = 1.0
) -> DataFrame:
    """Estimate each feature's effect on the log odds of high quality, with its standard error."""
    learner = LogisticRegression(load_examples(spark, data))
    weights = learner.fit({"c": c}).weights
    std_errors = learner.standard_errors({"c": c})
    effects = create_small_df(
        spark,
        zip(weights, weights.values(), std_errors, learner.examples.scaling.deviations),
        "feature string, weight double, standard_error double, deviation double",
    )
    return assign(
        effects,
        z_score="try_divide(weight, standard_error)",
        per_deviation="weight * deviation",
    )


def random_forest_classifier(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Classify the test recipes with a random forest of 100 trees."""
    return _train_and_predict(BranchedForest, spark, data, results_dir)


def svm_classifier(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Classify the test recipes with an RBF-kernel SVM and calibrated probabilities."""
    return _train_and_predict(SupportVectorMachine, spark, data, results_dir, "margin")


def knn_classifier(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Classify the test recipes by majority vote of their five nearest training neighbours."""
    examples = load_examples(spark, data)
    predictions = (
        NearestNeighbours(examples)
        .fit(NearestNeighbours.default)
        .predict(examples.test)
    )
    return predictions.selectExpr(
        "recipe_id", "target", "neighbours.id AS neighbour_ids", *_PREDICTION_COLUMNS
    )


def approx_recipe_neighbours(
    spark: SparkSession,
    data: TableLocations,
    radius_factor: float = APPROX_RADIUS_FACTOR,
) -> DataFrame:
    """Find five approximate nearest neighbours in the training set for each test recipe."""
    examples = load_examples(spark, data)
    model = NearestNeighbours(examples).fit(NearestNeighbours.default)
    neighbours_df = model.with_neighbours(examples.test, radius_factor).selectExpr(
        "recipe_id", "posexplode(neighbours) AS (place, neighbour)"
    )
    return assign(
        neighbours_df,
        position="place + 1",
        neighbour_id="neighbour.id",
        neighbour_target="neighbour.label",
        distance="neighbour.distance",
    ).drop("place", "neighbour")


def _train_and_predict(
    learner_cls: type[Learner],
    spark: SparkSession,
    data: TableLocations,
    results_dir: str | None,
    *extra_columns: str,
) -> DataFrame:
    examples = load_examples(spark, data)
    model = learner_cls(examples).fit(learner_cls.default)
    model.save(
        ResultStore(spark, results_dir), f"models/{get_result_name(learner_cls.name)}"
    )
    return model.predict(examples.test).select(
        "recipe_id", "target", *extra_columns, *_PREDICTION_COLUMNS
    )


def _search_and_refit(
    learner_cls: type[Learner],
    spark: SparkSession,
    data: TableLocations,
    results_dir: str | None,
) -> GridSearchResult:
    learner = learner_cls(load_examples(spark, data))
    search = GridSearchResult.run(learner)
    best_model = learner.fit(search.grid[search.best])
    best_model.save(
        ResultStore(spark, results_dir), f"models/{get_result_name(learner_cls.name)}"
    )
    return search


def _scores(
    spark: SparkSession, search: GridSearchResult, param_schema: str
) -> DataFrame:
    return create_small_df(
        spark,
        [
            (*params.values(), float(score), index == search.best)
            for index, (params, score) in enumerate(zip(search.grid, search.means))
        ],
        f"{param_schema}, cv_f1 double, is_best boolean",
    )
