"""Parse recipe nutrition strings and compute nutrition score components."""

from __future__ import annotations

from collections.abc import Mapping

from larder.functions.lists import WHITESPACE_PATTERN
from larder.functions.sql import clip, finite, number, text

# Fields in the order they appear in a nutrition string.
NUTRITION_FIELDS = (
    "calories",
    "total_fat",
    "sugar",
    "sodium",
    "protein",
    "saturated_fat",
    "carbohydrates",
)

# Maximum points per nutrition score component. The values sum to 100.
MAX_POINTS = {
    "protein_points": 25,
    "fat_points": 20,
    "sugar_points": 15,
    "sodium_points": 15,
    "calorie_points": 25,
}

_NUMBER_PATTERN = (
    r"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|nan|inf(?:inity)?+)"
)
_NUMBER_LIST_PATTERN = text(
    rf"(?i)\A[\[\]]*+{WHITESPACE_PATTERN}{_NUMBER_PATTERN}{WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}{_NUMBER_PATTERN}{WHITESPACE_PATTERN})*+[\[\]]*+\z"
)
_NUMBER_TOKEN_PATTERN = text(r"[0-9.a-zA-Z+-]+")


def nutrition_pieces(nutrition: str) -> str:
    """Parse a string like `[210.1, 11.7, nan]` into doubles, or null if any item is non-numeric."""
    values = f"try_cast(regexp_extract_all({nutrition}, {_NUMBER_TOKEN_PATTERN}, 0) AS ARRAY<DOUBLE>)"
    return f"IF({nutrition} RLIKE {_NUMBER_LIST_PATTERN}, {values}, NULL)"


def get_nutrition_value(values: str, field: str) -> str:
    """Return a field from the `nutrition_pieces` array: 0 if missing, null if non-finite."""
    index = NUTRITION_FIELDS.index(field)
    return f"IF(array_size({values}) > {index}, {finite(f'{values}[{index}]')}, 0D)"


def raw_nutrition_points(maxima: Mapping[str, float]) -> dict[str, str]:
    """Return the unclipped nutrition score components.

    Scores reward high protein, low fat, sugar and sodium, and 300 to 600 calories.
    """
    return {
        "protein_points": f"protein / {number(maxima['protein'])} * 25",
        "fat_points": f"(20 - fat / {number(maxima['fat'])} * 20)",
        "sugar_points": f"(15 - sugar / {number(maxima['sugar'])} * 15)",
        "sodium_points": f"(15 - sodium / {number(maxima['sodium'])} * 15)",
        "calorie_points": """
            CASE WHEN calories < 300 THEN calories / 300 * 25
                 WHEN calories <= 600 THEN 25
                 ELSE (1200 - calories) / 600 * 25 END""",
    }


def points(maxima: Mapping[str, float]) -> dict[str, str]:
    """Return the nutrition score components, each clipped between 0 and its maximum points."""
    return {
        name: clip(raw, 0, MAX_POINTS[name])
        for name, raw in raw_nutrition_points(maxima).items()
    }
