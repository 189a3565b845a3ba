"""Tests for row-level formulas against hand-calculated values."""

import ast
import random

import pytest

from larder.functions import lists, nutrition, scores
from larder.functions.sql import clip, number, number_or_zero, text
from larder.operators.recipes import NUTRIENTS, FALLBACK_MAXIMA, NutritionScale
from larder.runtime import create_small_df


def evaluate(spark, expression, schema, rows):
    records = [row if isinstance(row, tuple) else (row,) for row in rows]
    df = create_small_df(spark, records, schema)
    return [value for (value,) in df.selectExpr(expression).collect()]


def test_parses_python_list_literals(spark):
    rng = random.Random(1)
    literals = [
        repr(
            [
                "".join(rng.choices("ab '\",[]\\é🍲", k=rng.randrange(6)))
                for _ in range(size % 5)
            ]
        )
        for size in range(300)
    ]
    expected = [ast.literal_eval(literal) for literal in literals]
    assert evaluate(spark, lists.entries("t"), "t string", literals) == expected
    assert evaluate(spark, lists.count_entries("t"), "t string", literals) == list(
        map(len, expected)
    )


def test_malformed_lists_return_null_count_and_no_entries(spark):
    # Synthetic inputs that are intentionally malformed.
    malformed = [None, "", "]", "[", "[a]", ",'a']", "['a']x"]
    malformed += ["['a',]", "[,'a']", "['a''b']", "['a\\']"]
    assert evaluate(spark, lists.count_entries("t"), "t string", malformed) == [
        None
    ] * len(malformed)
    assert evaluate(spark, lists.entries("t"), "t string", malformed) == [[]] * len(
        malformed
    )


def test_long_lists_are_parsed_without_truncation(spark):
    literals = [
        repr(["x"] * 200_000),
        "['" + "\\'" * 200_000 + "']",
        "['" + "\\'" * 200_000,
    ]
    assert evaluate(spark, lists.count_entries("t"), "t string", literals) == [
        200_000,
        1,
        None,
    ]


def test_calorie_points_peak_between_300_and_600(spark):
    points_expr = nutrition.points(FALLBACK_MAXIMA)["calorie_points"]
    calories = [-50.0, 150.0, 300.0, 600.0, 900.0, 1200.0, 5000.0]
    assert evaluate(spark, points_expr, "calories double", calories) == [
        0,
        12.5,
        25,
        25,
        12.5,
        0,
        0,
    ]


def test_difficulty_grades_at_boundary_values(spark):
    cases = {
        (15.0, 0.3): 0,
        (16.0, 0.3): 1,
        (15.0, 0.35): 1,
        (30.0, 0.6): 1,
        (31.0, 0.1): 2,
        (5.0, 0.65): 2,
        (None, 0.1): 1,
        (None, 0.65): 2,
    }
    grades = evaluate(spark, scores.difficulty("m", "c"), "m double, c double", cases)
    assert grades == list(cases.values())


def test_clip_preserves_nulls(spark):
    assert evaluate(spark, clip("x", 0, 1), "x double", [-1.0, 0.5, 2.0, None]) == [
        0,
        0.5,
        1,
        None,
    ]


def test_non_numeric_values_default_to_zero(spark):
    values = ["0.25", "n/a", "NaN", None]
    assert evaluate(spark, number_or_zero("x"), "x string", values) == [0.25, 0, 0, 0]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "${env:HOME}", "{braces}", "50%"]
)
def test_string_literals_preserve_special_characters(spark, value):
    assert evaluate(spark, text(value), "x int", [0]) == [value]


def test_numeric_literals_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1e-300, 1e300, float("-inf"), None]
    assert list(spark.range(1).selectExpr(*map(number, values)).first()) == values


def test_scale_without_positive_values_uses_fallback_maxima(spark):
    schema = ", ".join(f"{name} double" for name in NUTRIENTS)
    scale = NutritionScale.fit(
        create_small_df(spark, [(None, -1.0, 2.0, 0.0, None, -3.0)], schema)
    )
    assert scale.maxima == FALLBACK_MAXIMA
    assert list(scale.medians.values()) == [0, -1, 2, 0, 0, -3]
