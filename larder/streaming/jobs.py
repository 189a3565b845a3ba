"""Streaming jobs. Each accepts a streaming DataFrame from any source and shares its logic with
the batch job, so their results match regardless of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.sql import assign
from larder.operators import metrics, profiles, recipes
from larder.operators.joins import LookupTable
from larder.operators.meal_plans import Planner
from larder.operators.products import priced_products, purchase_counts
from larder.operators.reviews import aggregate_reviews
from larder.runtime import materialise
from larder.sources.changes import UpsertTable
from larder.sources.results import ResultStore
from larder.streaming.sinks import AppendStream, TableStream, UpsertStream


def recipe_ratings(reviews: DataFrame, results: ResultStore) -> TableStream:
    """Maintain each recipe's rating, review count, popularity and last review date."""
    review_stats = aggregate_reviews(reviews, last_review_date="date(max(reviewed_at))")
    updates = recipes.add_popularity(review_stats).select(
        "recipe_id",
        "avg_rating",
        "review_count",
        "popularity_score",
        "last_review_date",
    )
    return UpsertStream(updates, results, "live_recipe_ratings", ["recipe_id"])


def product_prices(
    order_lines: DataFrame, products: DataFrame, results: ResultStore
) -> TableStream:
    """Maintain the purchase count and price of each known product.

    Order lines are aggregated before the join, so a hot product key joins once per micro-batch.
    """

    def compute_prices(counts: DataFrame, _: int) -> DataFrame:
        # Materialise first: the join may skip its input, leaving the aggregation state uncommitted.
        return priced_products(products, materialise(counts)).drop("product_name")

    counts = purchase_counts(order_lines)
    return UpsertStream(
        counts, results, "live_product_prices", ["product_id"], compute_prices
    )


def stream_recipe_scores(
    raw_recipes: DataFrame, scale: recipes.NutritionScale, results: ResultStore
) -> TableStream:
    """Score incoming recipes against a fixed nutrition scale and flag those that exceed it."""
    scored_df = recipes.score_recipes(
        recipes.parse_recipes(raw_recipes), scale
    ).selectExpr(
        "recipe_id",
        "nutrition_score",
        "price_per_serving",
        "difficulty_encoded",
        f"{scale.exceeded()} AS beyond_maxima",
    )
    return AppendStream(scored_df, results, "live_recipe_scores")


def user_profiles(save_events: DataFrame, results: ResultStore) -> TableStream:
    """Maintain each user's latest profile and distinct save count."""
    updates = profiles.get_latest_profiles(
        deduplicate_stream(save_events, ["save_id"]), save_count="count(*)"
    )
    return UpsertStream(updates, results, "live_user_profiles", ["user_id"])


def meal_plans(
    requests: DataFrame,
    scored_recipes: DataFrame,
    stored_profiles: DataFrame,
    results: ResultStore,
) -> TableStream:
    """Build one meal plan per request, routing requests without a profile to a separate table."""
    profile_lookup = LookupTable(
        stored_profiles.select("user_id", "save_id", *profiles.LIMIT_COLUMNS),
        ["user_id"],
    )
    planner = Planner(scored_recipes, profile_lookup.table)
    unmatched_table = UpsertTable(results, "live_unserved_requests", ["request_id"])

    def build_plans(batch_df: DataFrame, batch_id: int) -> DataFrame:
        joined_df = profile_lookup.join(
            materialise(profiles.deduplicate_requests(batch_df)), "left"
        )
        unmatched_table.upsert(profiles.filter_unmatched_requests(joined_df), batch_id)
        return planner.plans(profiles.filter_matched_requests(joined_df)).select(
            "request_id",
            "meal_number",
            "user_id",
            "tier",
            "recipe_id",
            "price_per_serving",
            "calories",
        )

    unique_requests = deduplicate_stream(
        requests.drop("base_ingredients"), ["request_id"]
    )
    keys = ["request_id", "meal_number"]
    return UpsertStream(unique_requests, results, "live_meal_plans", keys, build_plans)


def daily_model_metrics(predictions: DataFrame, results: ResultStore) -> TableStream:
    """Maintain daily confusion matrix counts and F1 for each model."""
    labelled_df = metrics.get_valid_predictions(predictions).where("label IN (0, 1)")
    dated_df = assign(labelled_df, score_date="date(scored_at)").select(
        "model", "sample_id", "score_date", "label", "prediction"
    )
    keys = ["model", "score_date"]
    updates = metrics.compute_confusion_counts(
        deduplicate_stream(dated_df, ["model", "sample_id"]), keys
    )
    return UpsertStream(updates, results, "live_daily_model_metrics", keys)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, regardless of how many duplicates arrive or how late.

    Streaming `dropDuplicates` shuffles every duplicate of a key to the same task. Deduplicating
    within each Arrow batch first prevents a heavily duplicated row from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
