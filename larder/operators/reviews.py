"""Aggregate the review log into per-recipe ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.sql import assign, finite, named_columns, nan_to_null, safe_divide

TOTAL_COLUMNS = ("rating_sum", "rating_count", "review_count")


def aggregate_reviews(reviews: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute per-recipe totals and `extra_aggs`. Unlike means, totals are additive across batches.

    All finite ratings are included, even zeros. `review_count` counts rows with a non-null user ID.
    """
    rating = finite("rating")
    return reviews.groupBy("recipe_id").agg(
        *named_columns(
            rating_sum=f"sum({rating})",
            rating_count=f"count({rating})",
            review_count="count(user_id)",
            **extra_aggs,
        )
    )


def add_ratings(totals: DataFrame) -> DataFrame:
    """Derive `avg_rating` and `review_count` from `aggregate_reviews` totals; 0 if unreviewed."""
    return assign(
        totals,
        avg_rating=safe_divide("rating_sum", "rating_count"),
        review_count="coalesce(review_count, 0L)",
    )


def get_first_reviews(reviews: DataFrame) -> DataFrame:
    """Return each recipe's earliest review and row count. Break ties by lowest user ID, then rating."""
    rating = nan_to_null("rating")
    # The isnull flags sort nulls last. Unlike a window, an aggregate reduces hot keys before the shuffle.
    sort_key = f"struct(reviewed_at, isnull(user_id), user_id, isnull({rating}), {rating} AS rating)"
    earliest = reviews.groupBy("recipe_id").agg(
        *named_columns(head=f"min({sort_key})", row_count="count(*)")
    )
    return earliest.selectExpr(
        "recipe_id",
        "head.user_id",
        "head.rating",
        "date(head.reviewed_at) AS review_date",
        "row_count",
    )
