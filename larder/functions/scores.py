"""Recipe scores based on nutrition, price, preparation time, reviews and complexity."""

from __future__ import annotations

from larder.functions.sql import clip, number

HEALTH_SCORE_THRESHOLD = 70


def affordability(price: str, halfway_price: float = 10) -> str:
    """Score affordability: 1 at zero price, 0.5 at `halfway_price`, then decaying towards 0."""
    return f"1 / (1 + {price} / {number(halfway_price)})"


def cost_efficiency(nutrition_score: str, price: str) -> str:
    """Return nutrition points per unit cost, smoothed to avoid inflating very cheap meals."""
    return f"{nutrition_score} / ({price} + 1)"


def nutrition_per_price(nutrition_score: str, price: str) -> str:
    """Return nutrition points per unit cost, clipped to [0, 50]."""
    return clip(f"try_divide({nutrition_score}, {price})", 0, 50)


def time_efficiency(nutrition_score: str, minutes: str) -> str:
    """Return smoothed nutrition points per ten minutes of preparation, or null if undefined."""
    return f"try_divide({nutrition_score}, {minutes} / 10 + 1)"


def raw_popularity(rating: str, review_count: str) -> str:
    """Return the rating as a fraction of five stars, weighted by the log-scaled review count."""
    return f"{rating} * ln(1 + {review_count}) / 5"


def popularity(rating: str, review_count: str) -> str:
    """Return `raw_popularity` clipped to [0, 1]."""
    return clip(raw_popularity(rating, review_count), 0, 1)


def complexity(ingredient_count: str, step_count: str, scale: float = 20) -> str:
    """Return the sum of the ingredient and step counts, normalized by `scale`."""
    return f"({ingredient_count} + {step_count}) / {number(scale)}"


def difficulty(minutes: str, complexity_score: str) -> str:
    """Classify as easy (0), medium (1) or hard (2). Simple recipes with null minutes are medium."""
    return f"""
        CASE WHEN {minutes} > 30 OR {complexity_score} > 0.6D THEN 2
             WHEN {minutes} <= 15 AND {complexity_score} <= 0.3D THEN 0
             ELSE 1 END"""


def health(nutrition_score: str, affordability_score: str) -> str:
    """Return a score from 0 to 100, weighted 60% on nutrition and 40% on affordability."""
    return f"0.6D * {nutrition_score} + 0.4D * (100 * {affordability_score})"
