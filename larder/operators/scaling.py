"""Imputation and standardisation of numeric features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from larder.functions.sql import (
    INFINITY,
    array,
    assign,
    finite,
    named_columns,
    nan_to_null,
    number,
    quote_identifier,
    stack,
)


class FeatureSummary(NamedTuple):
    """A feature's counts and finite-value statistics. Statistics are 0 if no value is finite."""

    rows: int = 0
    finite: int = 0
    infinite: int = 0
    mean: float = 0.0
    variance: float = 0.0
    lowest: float = 0.0
    highest: float = 0.0


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature means for imputation and population standard deviations after imputation.

    A constant feature has a standard deviation of 0 and is only centred.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        return cls.of(summarise_features(df, features))

    @classmethod
    def of(cls, summaries: Mapping[str, FeatureSummary]) -> FeatureScaler:
        means, deviations = [], []
        for summary in summaries.values():
            has_variance = summary.lowest < summary.highest
            means.append(summary.mean if has_variance else summary.lowest)
            variance = (
                summary.variance * summary.finite / summary.rows
                if has_variance
                else 0.0
            )
            deviations.append(math.sqrt(variance))
        return cls(list(summaries), means, deviations)

    @property
    def divisors(self) -> list[float]:
        return [stddev or 1.0 for stddev in self.deviations]

    def only(self, features: Sequence[str]) -> FeatureScaler:
        """Return a scaler restricted to the given features."""
        indices = [self.features.index(feature) for feature in features]
        return FeatureScaler(
            list(features),
            [self.means[i] for i in indices],
            [self.deviations[i] for i in indices],
        )

    def without_constants(self) -> FeatureScaler:
        return self.only(
            [name for name, stddev in zip(self.features, self.deviations) if stddev]
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Cast the features to double and impute nulls and NaNs with the mean."""
        return assign(df, **dict(zip(self.features, self._filled())))

    def standardise(self, df: DataFrame) -> DataFrame:
        """Replace the features with their z-scores. Missing values become exactly 0."""
        return assign(df, **dict(zip(self.features, self._scores())))

    def point(self) -> str:
        """Return the z-scores as a single SQL array expression."""
        return array(self._scores())

    def _filled(self) -> list[str]:
        return [
            f"coalesce({nan_to_null(f'double({quote_identifier(feature)})')}, {number(mean)})"
            for feature, mean in zip(self.features, self.means)
        ]

    def _scores(self) -> list[str]:
        return [
            f"({value} - {number(mean)}) / {number(divisor)}"
            for value, mean, divisor in zip(self._filled(), self.means, self.divisors)
        ]


def summarise_features(
    df: DataFrame, features: Sequence[str]
) -> dict[str, FeatureSummary]:
    """Compute summary statistics for each feature in a single pass."""
    stack_rows = [
        (index, f"double({quote_identifier(feature)})")
        for index, feature in enumerate(features)
    ]
    values = assign(
        df.selectExpr(stack(stack_rows, "feature", "given")), value=finite("given")
    )
    feature_stats = values.groupBy("feature").agg(
        *named_columns(
            rows="count(*)",
            finite="count(value)",
            infinite=f"count_if(abs(given) = {INFINITY})",
            mean="coalesce(avg(value), 0D)",
            variance="coalesce(var_pop(value), 0D)",
            lowest="coalesce(min(value), 0D)",
            highest="coalesce(max(value), 0D)",
        )
    )
    summaries = {
        features[index]: FeatureSummary(*stats)
        for index, *stats in feature_stats.collect()
    }
    return {feature: summaries.get(feature, FeatureSummary()) for feature in features}


def replace_infinities(
    df: DataFrame, summaries: Mapping[str, FeatureSummary]
) -> DataFrame:
    """Replace infinite values with the feature's finite maximum or minimum, or 0 if it has none."""
    replacements = {
        feature: f"""
            CASE {quote_identifier(feature)} WHEN {INFINITY} THEN {number(summary.highest)}
                                   WHEN -{INFINITY} THEN {number(summary.lowest)}
                                   ELSE {quote_identifier(feature)} END"""
        for feature, summary in summaries.items()
        if summary.infinite
    }
    return assign(df, **replacements)
