"""Evaluation of binary classifiers from their predictions: metrics, curves and rankings.

Predictions have the columns `model`, `label`, `probability` and `prediction`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sql import (
    assign,
    named_columns,
    number_or_zero,
    safe_divide,
    stack,
    text,
)
from larder.operators.joins import join_lookup
from larder.operators.ordering import add_row_numbers, add_running_totals

METRICS = ("accuracy", "precision", "recall", "f1_score", "auc_roc")

# Substrings of a model name that identify neural networks and model families.
NETWORK_KEYWORDS = ("MLP", "CNN")
FAMILY_KEYWORDS = {
    "Tree-based": ("Tree", "Forest"),
    "Linear": ("Regression", "Linear"),
    "Probabilistic": ("Bayes", "Naive"),
    "Instance-based": ("k-NN", "Neighbors"),
}
DEFAULT_FAMILY = "Neural Network"

# The (label, prediction) pair for each confusion matrix cell.
OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}

# Expressions over the threshold counts. Each axis is (value at point 0, value at later points).
_PREDICTED_POSITIVES = "(running_positives + running_negatives)"
_PRECISION = ("1D", f"running_positives / {_PREDICTED_POSITIVES}")
_RECALL = ("0D", "running_positives / total_positives")
_FALSE_POSITIVE_RATE = ("0D", "running_negatives / total_negatives")
# The previous point is derived from the current row's counts, which avoids a second sort.
_PR_AUC = f"""
    sum(positives / total_positives / 2 * ({_PRECISION[1]} + coalesce(
        try_divide(running_positives - positives, {_PREDICTED_POSITIVES} - positives - negatives), 1D)))"""
# The fraction of correctly ranked positive-negative pairs, computed without generating the pairs.
_ROC_AUC = """
    try_divide(sum(negatives * (running_positives - positives / 2)),
               double(sum(positives)) * sum(negatives))"""


def predicted_class_expr(probability: str) -> str:
    """Return a SQL expression that is 1 if the probability is strictly above 0.5, else 0."""
    return f"int({probability} > 0.5D)"


def get_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Filter the log to successfully scored rows and add `prediction`."""
    scored = prediction_log.where("probability BETWEEN 0 AND 1")
    return assign(scored, prediction=predicted_class_expr("probability"))


def get_labelled_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the valid predictions that have a label, with duplicates removed."""
    labelled = get_valid_predictions(prediction_log).where("label IN (0, 1)")
    columns = ["model", "sample_id", "fold", "label", "probability", "prediction"]
    return labelled.select(*columns).distinct()


def compute_confusion_counts(
    predictions: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and positive-class F1 per group, for batch or streaming input."""
    counts = {
        outcome: f"count_if(label = {label} AND prediction = {prediction})"
        for outcome, (label, prediction) in OUTCOMES.items()
    }
    f1 = safe_divide(
        "2 * true_positives", "2 * true_positives + false_positives + false_negatives"
    )
    return assign(
        predictions.groupBy(*group_by).agg(*named_columns(**counts)), f1_score=f1
    )


def compute_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute `test_rows` and the five METRICS per model. Undefined ratios default to 0.

    ROC AUC is undefined for a single class; it defaults to 0.5 for neural networks and 0 otherwise.
    """
    row_count = " + ".join(OUTCOMES)
    model_stats = compute_confusion_counts(predictions, ["model"]).join(
        _compute_roc_auc(predictions), "model"
    )
    return model_stats.select(
        "model",
        *named_columns(
            test_rows=row_count,
            accuracy=safe_divide("true_positives + true_negatives", row_count),
            precision=safe_divide("true_positives", "true_positives + false_positives"),
            recall=safe_divide("true_positives", "true_positives + false_negatives"),
            f1_score="f1_score",
            auc_roc=f"coalesce(auc_roc, IF({_name_contains_expr(NETWORK_KEYWORDS)}, 0.5D, 0D))",
        ),
    )


def compute_cv_scores(predictions: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of F1 across folds, per group."""
    per_fold = compute_confusion_counts(predictions, [*group_by, "fold"])
    return per_fold.groupBy(*group_by).agg(
        *named_columns(
            fold_count="int(count(*))",
            cv_mean="avg(f1_score)",
            cv_std="stddev_pop(f1_score)",
        )
    )


def add_f1_rank(metrics: DataFrame) -> DataFrame:
    """Add `f1_rank`, starting at 1 for the highest F1. Ties are broken by model name."""
    ranked = add_row_numbers(metrics, [], [F.desc("f1_score"), "model"])
    return ranked.select(*metrics.columns, *named_columns(f1_rank="int(position)"))


def compare_models(metrics: DataFrame) -> DataFrame:
    """Build a ranked comparison from METRICS and `cv_mean`, with each model's type and family.

    Null or NaN metrics are treated as 0. Neural networks are not cross-validated, so their
    `cv_score` is their F1.
    """
    is_network = _name_contains_expr(NETWORK_KEYWORDS)
    comparison = metrics.select(
        "model",
        *named_columns(
            model_type=f"IF({is_network}, 'Neural Network', 'Baseline')",
            model_family=_model_family_expr(),
            **{metric: number_or_zero(metric) for metric in METRICS},
            cv_score=f"""
                IF({is_network} OR cv_mean IS NULL,
                   {number_or_zero("f1_score")}, {number_or_zero("cv_mean")})""",
        ),
    )
    return add_f1_rank(comparison)


def compute_family_scores(models: DataFrame) -> DataFrame:
    """Aggregate `f1_score` by model family into the model count, mean F1 and best model."""
    return models.groupBy(*named_columns(model_family=_model_family_expr())).agg(
        *named_columns(
            model_count="int(count(*))",
            mean_f1="avg(f1_score)",
            best_model="min_by(model, struct(-f1_score, model))",
            best_f1="max(f1_score)",
        )
    )


def select_best_models(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return the confusion counts of the `top_n` models with the highest F1."""
    return (
        compute_confusion_counts(predictions, ["model"])
        .orderBy(F.desc("f1_score"), "model")
        .limit(top_n)
    )


def build_confusion_matrices(counts: DataFrame) -> DataFrame:
    """Unpivot each model's confusion counts into four rows, one per label and prediction."""
    cells = [(*cell, outcome) for outcome, cell in OUTCOMES.items()]
    return counts.selectExpr(
        "model", stack(cells, "label", "prediction", "sample_count")
    )


def compute_roc_curves(predictions: DataFrame) -> DataFrame:
    """Compute the full ROC curve for each model with samples of both classes."""
    threshold_counts = _compute_threshold_counts(predictions).where(
        "total_positives > 0 AND total_negatives > 0"
    )
    return _build_curve(
        threshold_counts,
        false_positive_rate=_FALSE_POSITIVE_RATE,
        true_positive_rate=_RECALL,
    )


def compute_pr_curves(predictions: DataFrame) -> DataFrame:
    """Compute the full precision-recall curve and its AUC for each model with positive samples."""
    threshold_counts = _compute_threshold_counts(predictions).where(
        "total_positives > 0"
    )
    auc_scores = threshold_counts.groupBy("model").agg(*named_columns(pr_auc=_PR_AUC))
    return join_lookup(
        _build_curve(threshold_counts, precision=_PRECISION, recall=_RECALL),
        auc_scores,
        ["model"],
    )


def compute_evaluation_curves(predictions: DataFrame) -> DataFrame:
    """Compute ROC and PR curves, AUCs, F1 and rank for each model with samples of both classes."""
    threshold_counts = _compute_threshold_counts(predictions).where(
        "total_positives > 0 AND total_negatives > 0"
    )
    points = _build_curve(
        threshold_counts,
        true_positives=("0L", "running_positives"),
        false_positives=("0L", "running_negatives"),
        recall=_RECALL,
        false_positive_rate=_FALSE_POSITIVE_RATE,
        precision=_PRECISION,
    )
    auc_scores = threshold_counts.groupBy("model").agg(
        *named_columns(auc_roc=_ROC_AUC, pr_auc=_PR_AUC)
    )
    f1_scores = compute_confusion_counts(predictions, ["model"]).select(
        "model", "f1_score"
    )
    return join_lookup(
        points, add_f1_rank(auc_scores.join(f1_scores, "model")), ["model"]
    )


def fuse_predictions(tabular: DataFrame, image: DataFrame, key: str) -> DataFrame:
    """Average two models' `probability` per key; without an image score, keep the tabular one."""
    joined = tabular.selectExpr(key, "probability AS tabular_probability").join(
        image.selectExpr(key, "probability AS image_probability"), key, "left"
    )
    fused = (
        "coalesce((tabular_probability + image_probability) / 2, tabular_probability)"
    )
    return assign(
        joined, fused_probability=fused, prediction=predicted_class_expr(fused)
    )


def _compute_threshold_counts(predictions: DataFrame) -> DataFrame:
    """Count each class per model and threshold, with running (highest first) and overall totals."""
    per_threshold = predictions.groupBy("model", "probability").agg(
        *named_columns(
            positives="count_if(label = 1)",
            negatives="count_if(label = 0)",
            points="1L",
        )
    )
    count_columns = ["positives", "negatives", "points"]
    return add_running_totals(
        per_threshold, ["model"], [F.desc("probability")], count_columns
    )


def _compute_roc_auc(predictions: DataFrame) -> DataFrame:
    return (
        _compute_threshold_counts(predictions)
        .groupBy("model")
        .agg(*named_columns(auc_roc=_ROC_AUC))
    )


def _build_curve(threshold_counts: DataFrame, **axes: tuple[str, str]) -> DataFrame:
    """Number the curve's points from 1 and prepend point 0. Each axis is a (start, value) pair."""
    starts = ", ".join(f"{start} AS {axis}" for axis, (start, _) in axes.items())
    values = ", ".join(f"{value} AS {axis}" for axis, (_, value) in axes.items())
    origin = f"struct(0L AS point, double(NULL) AS threshold, {starts})"
    point = f"struct(running_points AS point, probability AS threshold, {values})"
    return threshold_counts.selectExpr(
        "model",
        f"inline(IF(running_points = 1, array({origin}, {point}), array({point})))",
    )


def _model_family_expr() -> str:
    cases = " ".join(
        f"WHEN {_name_contains_expr(keywords)} THEN {text(family)}"
        for family, keywords in FAMILY_KEYWORDS.items()
    )
    return f"CASE {cases} ELSE {text(DEFAULT_FAMILY)} END"


def _name_contains_expr(keywords: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(f"contains(model, {text(keyword)})" for keyword in keywords)
        + ")"
    )
