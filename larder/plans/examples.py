"""Prepare recipes for model training: labels, features, train/test split, folds and scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import assign, number
from larder.ml.training import LabelledDataset
from larder.operators import labels
from larder.operators.scaling import FeatureScaler
from larder.plans.recipes import load_dataset, load_scored_recipes
from larder.runtime import create_small_df
from larder.sources.results import ResultStore
from larder.sources.tables import TableLocations


def load_examples(
    spark: SparkSession, data: TableLocations, features: Sequence[str] | None = None
) -> LabelledDataset:
    """Load and label the recipes, impute missing values and split into training and test sets."""
    return LabelledDataset.of(
        labels.add_quality_label(load_dataset(spark, data)), features
    )


def recipe_quality_labels(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Label recipes as positive if they are in the top 30% for both nutrition and affordability."""
    recipes = load_scored_recipes(spark, data)
    thresholds = labels.compute_quality_thresholds(recipes)
    labelled_df = labels.add_quality_label(recipes, thresholds)
    return assign(
        labelled_df.select("recipe_id", "target"),
        nutrition_threshold=number(thresholds["nutrition_score"]),
        affordability_threshold=number(thresholds["affordability_score"]),
        positive_share=number(
            compute_class_balance(labels.count_by_class(labelled_df))["positive_share"]
        ),
    )


def recipe_model_features(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Return the sixteen mean-imputed model features and the label for each recipe."""
    labelled_df = labels.add_quality_label(load_dataset(spark, data))
    features = labels.select_model_features(labelled_df)
    return (
        FeatureScaler.fit(labelled_df, features)
        .fill(labelled_df)
        .select("recipe_id", *features, "target")
    )


def recipe_split(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Create a deterministic, stratified 70/30 train/test split of the recipes."""
    labelled_df = _load_labels(spark, data)
    split = labels.StratifiedSplit(labelled_df)
    ResultStore(spark, results_dir).report("split", **_compute_subset_balances(split))
    return split.apply(labelled_df).drop("fold")


def recipe_folds(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Assign the training recipes to five stratified cross-validation folds."""
    labelled_df = _load_labels(spark, data)
    return (
        labels.StratifiedSplit(labelled_df)
        .apply(labelled_df)
        .where("subset = 'train'")
        .drop("subset")
    )


def recipe_class_balance(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Compute the class balance of the full dataset, the training set and the test set."""
    balances = _compute_subset_balances(
        labels.StratifiedSplit(_load_labels(spark, data))
    )
    return create_small_df(
        spark,
        [(subset, *balance.values()) for subset, balance in balances.items()],
        "subset string, negatives bigint, positives bigint, positive_share double",
    )


def scaled_model_features(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Standardise the model features using only training set statistics, and save the scaler."""
    examples = load_examples(spark, data)
    ResultStore(spark, results_dir).write_json("models/scaling", examples.scaling)
    scaled_df = examples.scaling.standardise(examples.rows)
    return scaled_df.select("recipe_id", "subset", "target", *examples.features)


def compute_class_balance(class_counts: Mapping[int, int]) -> dict[str, float]:
    """Return the class counts and the share of positive examples for reporting."""
    positive_share = class_counts[1] / max(class_counts[0] + class_counts[1], 1)
    return {
        "negatives": class_counts[0],
        "positives": class_counts[1],
        "positive_share": positive_share,
    }


def _load_labels(spark: SparkSession, data: TableLocations) -> DataFrame:
    return labels.add_quality_label(load_scored_recipes(spark, data)).select(
        "recipe_id", "target"
    )


def _compute_subset_balances(
    split: labels.StratifiedSplit,
) -> dict[str, dict[str, float]]:
    counts_by_subset = {
        "all": split.sizes,
        "train": split.train_sizes,
        "test": split.test_sizes,
    }
    return {
        subset: compute_class_balance(counts)
        for subset, counts in counts_by_subset.items()
    }
