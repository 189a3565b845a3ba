"""Jobs for market recipe costs, shopping lists and ingredient-based recipe recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.functions.lists import normalize_string_set
from larder.operators import baskets, products, shopping
from larder.plans.meals import shopping_lists
from larder.plans.recipes import load_scored_recipes
from larder.runtime import stage, ensure_parallelism
from larder.sources.results import ResultStore
from larder.sources.tables import TableLocations, read_table, read_tables

MARKET_TABLES = ("market_products", "market_order_products")
# Ingredients assumed to be always available.
STAPLES = ("salt", "black pepper", "water")


def recipe_market_costs(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Compute each recipe's cost at one unit per product and list its unavailable ingredients."""
    raw_recipes = ensure_parallelism(read_table(spark, data, "raw_recipes"), "id")
    ingredient_baskets = stage(baskets.build_ingredient_baskets(raw_recipes))
    costs = shopping.compute_recipe_costs(
        ingredient_baskets, _load_priced_products(spark, data)
    )
    return ResultStore(spark, results_dir).write("recipe_market_costs", costs)


def market_shopping_lists(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Build a shopping list for each meal plan using market products and prices.

    Plans are generated only if `meal_plans` has not already run in this results directory.
    """
    results = ResultStore(spark, results_dir)
    lists = shopping_lists(results, data, _load_priced_products(spark, data))
    return results.write("market_shopping_lists", lists)


def pantry_recipes(
    spark: SparkSession,
    data: TableLocations,
    top_n: int = 5,
    max_missing: int = 2,
    staples: Sequence[str] = STAPLES,
) -> DataFrame:
    """Return the top recipes for each request's base ingredients.

    Recipes missing more than `max_missing` ingredients are excluded.
    """
    pantry_items = read_table(spark, data, "plan_requests").selectExpr(
        "request_id AS basket_id",
        f"explode({normalize_string_set('base_ingredients')}) AS item",
    )
    matches = shopping.find_cookable_recipes(
        pantry_items, _recipes(spark, data), top_n, max_missing, staples
    )
    return matches.withColumnRenamed("basket_id", "request_id")


def market_order_recipes(
    spark: SparkSession,
    data: TableLocations,
    top_n: int = 5,
    max_missing: int = 2,
    staples: Sequence[str] = STAPLES,
) -> DataFrame:
    """Return the top recipes for each market order, along with their missing ingredients."""
    recipes = _recipes(spark, data)
    order_ingredients = shopping.map_orders_to_ingredients(
        *read_tables(spark, data, *MARKET_TABLES), recipes
    )
    matches = shopping.find_cookable_recipes(
        order_ingredients, recipes, top_n, max_missing, staples
    )
    return matches.withColumnRenamed("basket_id", "order_id")


def _recipes(spark: SparkSession, data: TableLocations) -> DataFrame:
    return load_scored_recipes(spark, data, f"{baskets.INGREDIENT_SET} AS basket")


def _load_priced_products(spark: SparkSession, data: TableLocations) -> DataFrame:
    catalogue, order_lines = read_tables(spark, data, *MARKET_TABLES)
    return products.priced_products(catalogue, products.purchase_counts(order_lines))
