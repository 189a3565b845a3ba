"""Small test cases with hand-computed expected results."""

import pytest

from larder.operators import metrics
from larder.operators.names import match_shortest_names
from larder.runtime import create_small_df


def numbers(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x double")


def test_roc_and_pr_curves_with_tied_scores(spark):
    scores = [("m", 1, 0.9), ("m", 1, 0.6), ("m", 0, 0.6), ("m", 0, 0.2)]
    scores_df = create_small_df(
        spark, scores, "model string, label int, probability double"
    )
    roc_points = [
        row[1:]
        for row in metrics.compute_roc_curves(scores_df).orderBy("point").collect()
    ]
    assert roc_points == [
        (0, None, 0, 0),
        (1, 0.9, 0, 0.5),
        (2, 0.6, 0.5, 1),
        (3, 0.2, 1, 1),
    ]
    pr_points = metrics.compute_pr_curves(scores_df).orderBy("point").collect()
    assert [(p.recall, p.precision) for p in pr_points] == [
        (0, 1),
        (0.5, 1),
        (1, 2 / 3),
        (1, 0.5),
    ]
    assert pr_points[0].pr_auc == pytest.approx(0.5 + 0.5 * (1 + 2 / 3) / 2)


def test_phrase_matches_shortest_name_containing_all_tokens(spark):
    names = [
        "Oil, olive, virgin",
        "OLIVE oil (oil)",
        "Olive oil",
        "Crème",
        "Boiled egg",
        None,
    ]
    names_df = create_small_df(spark, enumerate(names), "id bigint, name string")
    phrases = ["oil olive", "virgin", "crÈme", "creme", "boil", "olive egg", "?!"]
    phrases_df = create_small_df(spark, zip(phrases), "phrase string")
    matches = dict(match_shortest_names(phrases_df, names_df, "id", "name").collect())
    assert matches == {"oil olive": 1, "virgin": 0, "crÈme": 3}
