"""Replay full source tables through the streaming jobs and return their output tables.

A stopped job resumes from its checkpoint when rerun with the same `results_dir`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.operators import profiles
from larder.operators.recipes import NUTRIENTS, NutritionScale, parse_nutrition
from larder.plans.recipes import load_scored_recipes
from larder.runtime import materialise
from larder.sources.results import ResultStore
from larder.sources.tables import TableLocations, read_table
from larder.streaming import jobs
from larder.streaming.sources import replay_table

FROZEN_SCALE = "models/nutrition_scale"


def stream_recipe_ratings(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Update each recipe's rating, review count and popularity from a stream of reviews."""
    results = ResultStore(spark, results_dir)
    return jobs.recipe_ratings(
        replay_table(results, data, "raw_interactions"), results
    ).catch_up()


def stream_product_prices(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Update purchase counts and estimated prices from a stream of order lines."""
    results = ResultStore(spark, results_dir)
    products = read_table(spark, data, "products")
    order_lines = replay_table(results, data, "order_products")
    return jobs.product_prices(order_lines, products, results).catch_up()


def stream_recipe_scoring(
    spark: SparkSession,
    data: TableLocations,
    results_dir: str | None = None,
    frozen_on: str = "2024-01-01",
) -> DataFrame:
    """Score a recipe stream using medians and maxima fitted on recipes from before `frozen_on`."""
    results = ResultStore(spark, results_dir)
    if not results.has(FROZEN_SCALE):
        raw_recipes = read_table(spark, data, "raw_recipes")
        historical_recipes = raw_recipes.where(
            f"submitted < DATE '{date.fromisoformat(frozen_on)}'"
        )
        nutrients = materialise(parse_nutrition(historical_recipes).select(*NUTRIENTS))
        results.write_json(FROZEN_SCALE, NutritionScale.fit(nutrients))
    scale = NutritionScale(**results.read_json(FROZEN_SCALE))
    return jobs.stream_recipe_scores(
        replay_table(results, data, "raw_recipes"), scale, results
    ).catch_up()


def stream_user_profiles(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Update stored profiles from a stream of save events, handling late and duplicate events."""
    results = ResultStore(spark, results_dir)
    stored = jobs.user_profiles(
        replay_table(results, data, "user_profiles"), results
    ).catch_up()
    return stored.select(
        "user_id",
        "save_id",
        "save_count",
        *profiles.LIMIT_COLUMNS,
        *profiles.LIST_COLUMNS,
    )


def stream_meal_plans(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Generate meal plans from a stream of requests, processing each request exactly once."""
    results = ResultStore(spark, results_dir)
    latest_profiles = profiles.get_latest_profiles(
        read_table(spark, data, "user_profiles")
    )
    requests = replay_table(results, data, "plan_requests")
    return jobs.meal_plans(
        requests, load_scored_recipes(spark, data), latest_profiles, results
    ).catch_up()


def stream_daily_model_metrics(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Update each model's daily confusion matrix and F1 score from a stream of predictions."""
    results = ResultStore(spark, results_dir)
    return jobs.daily_model_metrics(
        replay_table(results, data, "model_predictions"), results
    ).catch_up()
