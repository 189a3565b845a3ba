"""Dataset preparation, cross-validation and tuning shared by all recipe classifiers."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import product
from threading import Lock
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame

from larder.functions.sql import assign
from larder.ml.blocks import RowBlocks
from larder.operators.labels import NUM_FOLDS, StratifiedSplit, select_model_features
from larder.operators.metrics import compute_confusion_counts, predicted_class_expr
from larder.operators.sampling import uniform_hash_expr
from larder.operators.scaling import FeatureScaler
from larder.runtime import run_concurrently, materialise
from larder.sources.results import ResultStore

log = logging.getLogger(__name__)

Hyperparameters = dict[str, Any]

# Training block layout: three metadata columns, followed by the standardised features.
TARGET, FOLD, DRAW = range(3)
FEATURE_SLICE = slice(3, None)
NO_FOLD = -1


@dataclass(frozen=True)
class LabelledDataset:
    """Materialised recipes with `target`, `subset`, `fold` and imputed, unscaled features."""

    rows: DataFrame
    filling: FeatureScaler
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]
    # Learners run concurrently; the lock ensures that shared state is computed only once.
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def of(
        cls, labelled_df: DataFrame, features: Sequence[str] | None = None
    ) -> LabelledDataset:
        """Impute and split a materialised DataFrame that has `recipe_id` and `target`."""
        features = list(features or select_model_features(labelled_df))
        imputer, split = run_concurrently(
            labelled_df.sparkSession,
            [
                partial(FeatureScaler.fit, labelled_df, features),
                partial(StratifiedSplit, labelled_df),
            ],
        )
        imputed_df = imputer.fill(labelled_df).select("recipe_id", "target", *features)
        return cls(
            materialise(split.apply(imputed_df)),
            imputer,
            split.train_sizes,
            split.test_sizes,
        )

    @property
    def features(self) -> list[str]:
        return self.filling.features

    @property
    def train(self) -> DataFrame:
        return self.rows.where("subset = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.where("subset = 'test'")

    @property
    def train_count(self) -> int:
        return sum(self.train_sizes.values())

    @property
    def scaling(self) -> FeatureScaler:
        """Feature means and standard deviations, fitted on the training set only."""
        with self._lock:
            return self._scaling

    @property
    def blocks(self) -> RowBlocks:
        """The training set as blocks with columns TARGET, FOLD, DRAW and FEATURE_SLICE."""
        with self._lock:
            return self._blocks

    @cached_property
    def _scaling(self) -> FeatureScaler:
        return FeatureScaler.fit(self.train, self.features)

    @cached_property
    def _blocks(self) -> RowBlocks:
        vector_expr = f"concat(array(target, fold, {uniform_hash_expr('recipe_id')}), {self._scaling.point()})"
        return RowBlocks(self.train, "recipe_id", vector_expr, self.train_count)


class Model(Protocol):
    """A fitted classifier. Implementations also provide a `load(store, name)` class method."""

    def predict(self, recipes_df: DataFrame) -> DataFrame:
        """Add the class 1 `probability` and the `prediction`. Features may have missing values."""

    def save(self, store: ResultStore, name: str) -> None:
        """Save all state required by `predict`."""


class Learner(ABC):
    """Base class for a classification algorithm, with default hyperparameters and a search grid."""

    name: str
    default: Hyperparameters = {}
    grid: Sequence[Hyperparameters] = ({},)

    def __init__(self, dataset: LabelledDataset):
        self.examples = dataset

    @abstractmethod
    def fit(self, params: Hyperparameters, held_out_fold: int = NO_FOLD) -> Model:
        """Fit a model on the training set, excluding `held_out_fold`."""

    def cross_validate(self, grid: Sequence[Hyperparameters]) -> np.ndarray:
        """Return F1 per parameter set and fold. Override this to share work between fits."""

        def score_fold(params: Hyperparameters, fold: int) -> float:
            validation_df = assign(
                self.examples.train.where(f"fold = {fold}"), label="target"
            )
            return (
                compute_confusion_counts(
                    self.fit(params, fold).predict(validation_df), []
                )
                .first()
                .f1_score
            )

        jobs = [
            partial(score_fold, params, fold)
            for params in grid
            for fold in range(NUM_FOLDS)
        ]
        return np.reshape(
            run_concurrently(self.examples.rows.sparkSession, jobs), (-1, NUM_FOLDS)
        )


@dataclass(frozen=True)
class GridSearchResult:
    """Cross-validated F1 scores for each parameter set in a grid."""

    grid: Sequence[Hyperparameters]
    fold_scores: np.ndarray

    @classmethod
    def run(
        cls, learner: Learner, grid: Sequence[Hyperparameters] | None = None
    ) -> GridSearchResult:
        grid = grid or learner.grid
        return cls(grid, learner.cross_validate(grid))

    @property
    def means(self) -> np.ndarray:
        # Sort first so that the floating-point mean does not depend on the order of the scores.
        return np.sort(self.fold_scores, axis=1).mean(axis=1)

    @property
    def best(self) -> int:
        """The index of the best parameter set; ties resolve to the first."""
        return int(self.means.argmax())

    def summary(self) -> dict[str, Any]:
        return {
            "setting": self.grid[self.best],
            "cv_mean": float(self.means[self.best]),
            "cv_std": float(self.fold_scores[self.best].std()),
        }


def tune(learner: Learner) -> tuple[Model, GridSearchResult]:
    """Fit with the best hyperparameters, falling back to the defaults if grid search fails."""
    try:
        search = GridSearchResult.run(learner)
    except Exception:
        if len(learner.grid) == 1:
            raise
        log.exception(
            "The search for %s failed; using its default setting.", learner.name
        )
        search = GridSearchResult.run(learner, [learner.default])
    return learner.fit(search.grid[search.best]), search


def build_param_grid(**param_values: Sequence) -> list[Hyperparameters]:
    """Return the Cartesian product of the values, with the last parameter varying fastest."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def f1_scores(confusion: np.ndarray) -> np.ndarray:
    """Compute class 1 F1 (0 if undefined) from confusion matrices `[..., label, prediction]`."""
    twice_tp = 2.0 * confusion[..., 1, 1]
    return twice_tp / np.maximum(
        twice_tp + confusion[..., 0, 1] + confusion[..., 1, 0], 1
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a `prediction` column derived from `probability`."""
    return assign(scored_df, prediction=predicted_class_expr("probability"))
