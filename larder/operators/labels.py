"""Recipe quality labels, feature selection and the stratified train/test split."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from larder.functions.sql import SEED, array, assign, number, packed_array_literal
from larder.operators.profiling import get_numeric_columns
from larder.operators.quantiles import compute_column_quantiles
from larder.runtime import get_shuffle_partitions

LABEL_SCORES = ("nutrition_score", "affordability_score")
QUALITY_PERCENTILE = 70
TEST_PERCENT = 30
NUM_FOLDS = 5
_SLICES_PER_PARTITION = 8

# Input features for the recipe classifiers, in the order that the convolution reads them.
MODEL_FEATURES = (
    "nutrition_score",
    "affordability_score",
    "time_efficiency",
    "popularity_score",
    "prep_time",
    "price_per_serving",
    "calories",
    "protein",
    "carbohydrates",
    "fat",
    "sugar",
    "sodium",
    "difficulty_encoded",
    "ingredient_count",
    "step_count",
    "complexity_score",
)


def select_model_features(recipes: DataFrame) -> list[str]:
    """Return the available MODEL_FEATURES or, if under three, the first eight numeric columns."""
    available = [feature for feature in MODEL_FEATURES if feature in recipes.columns]
    if len(available) >= 3:
        return available
    return get_numeric_columns(recipes, without=("recipe_id", "target"))[:8]


def compute_quality_thresholds(recipes: DataFrame) -> dict[str, float | None]:
    """Return the 70th percentiles of the nutrition and affordability scores."""
    quantiles = compute_column_quantiles(recipes, LABEL_SCORES, [QUALITY_PERCENTILE])
    return {score: threshold for score, [threshold] in quantiles.items()}


def add_quality_label(
    recipes: DataFrame, thresholds: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Add `target`: 1 if a recipe meets both thresholds, computed from `recipes` by default."""
    thresholds = thresholds or compute_quality_thresholds(recipes)
    meets_thresholds = " AND ".join(
        f"{score} >= {number(threshold)}" for score, threshold in thresholds.items()
    )
    return assign(recipes, target=f"IF({meets_thresholds}, 1, 0)")


def count_by_class(labelled: DataFrame) -> dict[int, int]:
    """Return the row counts for target 0 and target 1."""
    [counts] = labelled.selectExpr(
        "count_if(target = 0)", "count_if(target = 1)"
    ).collect()
    return dict(enumerate(counts))


class StratifiedSplit:
    """A stratified split of labelled recipes into a test set and training folds.

    Each class is ordered by a hash of the id. The first rows form the test set and the rest are
    assigned to folds round-robin, so sizes are exact and input order is irrelevant. Hashes are
    uniform, so their prefixes divide a class into balanced buckets, which are numbered in parallel.
    """

    def __init__(self, labelled: DataFrame):
        num_partitions = get_shuffle_partitions(labelled.sparkSession)
        self._counts = np.zeros((2, _SLICES_PER_PARTITION * num_partitions), int)
        bucket_counts = self._sliced(labelled).groupBy("target", "piece").count()
        for target, bucket, count in bucket_counts.collect():
            self._counts[target, bucket] = count
        self.sizes = dict(enumerate(self._counts.sum(axis=1).tolist()))
        self.test_sizes = allocate_test_counts(self.sizes)
        self.train_sizes = {
            c: size - self.test_sizes[c] for c, size in self.sizes.items()
        }

    def apply(self, labelled: DataFrame) -> DataFrame:
        """Add `subset` ('train' or 'test') and, for training rows, the cross-validation `fold`."""
        rows_before = self._counts.cumsum(axis=1) - self._counts
        offsets = array(
            packed_array_literal(
                (rows_before[c] - self.test_sizes[c]).tolist(), "BIGINT"
            )
            for c in (0, 1)
        )
        index_in_bucket = "row_number() OVER (PARTITION BY target, piece ORDER BY draw, recipe_id) - 1"
        train_index = f"({offsets}[target][piece] + place)"
        numbered = assign(
            assign(self._sliced(labelled), place=index_in_bucket), place=train_index
        )
        return assign(
            numbered,
            subset="IF(place < 0, 'test', 'train')",
            fold=f"IF(place < 0, NULL, int(place % {NUM_FOLDS}))",
        ).drop("draw", "piece", "place")

    def _sliced(self, labelled: DataFrame) -> DataFrame:
        hashed = assign(
            labelled, draw=f"md5(concat(string(recipe_id), '-split-{SEED}'))"
        )
        hash_prefix = "bigint(conv(left(draw, 8), 16, 10))"
        return assign(
            hashed,
            piece=f"int(shiftright({hash_prefix} * {self._counts.shape[1]}, 32))",
        )


def allocate_test_counts(class_sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate test rows to classes by the largest remainder method, preserving class proportions."""
    total = max(sum(class_sizes.values()), 1)
    test_size = -(-TEST_PERCENT * sum(class_sizes.values()) // 100)
    test_counts = {
        label: test_size * size // total for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_size * class_sizes[label] % total), label),
    )
    for label in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts
