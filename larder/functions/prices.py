"""Price estimates for sources without price data."""

from __future__ import annotations

from larder.functions.sql import number, text, deterministic_uniform

# Minimum and maximum unit price by grocery department.
DEPARTMENT_PRICE_RANGES = {
    "produce": (1.0, 5.0),
    "dairy eggs": (2.0, 8.0),
    "beverages": (1.5, 6.0),
    "canned goods": (1.0, 4.0),
    "dry goods pasta": (1.0, 5.0),
    "meat seafood": (3.0, 15.0),
    "bakery": (2.0, 7.0),
    "frozen": (2.0, 10.0),
    "pantry": (1.0, 6.0),
}
DEFAULT_PRICE_RANGE = (1.0, 5.0)


def serving_price(recipe_id: str, ingredient_count: str) -> str:
    """Estimate a serving price as 0.5 per ingredient, clipped to [2, 8], plus jitter of up to +/-1.

    Falls back to a price in [3, 7] if the ingredient count is null.
    """
    uniform = deterministic_uniform(recipe_id)
    estimated_price = (
        f"greatest(2, least(8, {ingredient_count} / 2)) + 2 * {uniform} - 1"
    )
    return f"round(IF({ingredient_count} IS NULL, 3 + 4 * {uniform}, {estimated_price}), 2)"


def unit_price(product_id: str, department: str, purchase_count: str) -> str:
    """Sample a price from the department's range and discount it up to 50% by purchase count."""
    low, high = (_price_bound(department, bound_index) for bound_index in (0, 1))
    list_price = f"({low} + {deterministic_uniform(product_id)} * ({high} - {low}))"
    return f"round({list_price} * greatest(0.5D, 1 - {purchase_count} / 1000), 2)"


def _price_bound(department: str, bound_index: int) -> str:
    cases = " ".join(
        f"WHEN {text(name)} THEN {number(price_range[bound_index])}"
        for name, price_range in DEPARTMENT_PRICE_RANGES.items()
    )
    return (
        f"CASE {department} {cases} ELSE {number(DEFAULT_PRICE_RANGE[bound_index])} END"
    )
