"""Brute-force DuckDB reference queries used to test the market jobs."""

from larder.plans.baskets_sql import RECIPE_BASKETS, normalised_set_expr
from larder.plans.loads_sql import (
    WORDS,
    build_product_prices_query,
    build_shortest_name_query,
)
from larder.plans.meals_sql import RECIPES_WITH_SETS, build_shopping_lists_query

MARKET_PRICES = build_product_prices_query("market_products", "market_order_products")

RECIPE_INGREDIENTS = (
    f"SELECT recipe_id, unnest(basket) AS ingredient FROM ({RECIPE_BASKETS})"
)

RECIPE_MARKET_COSTS = f"""
    WITH used AS MATERIALIZED ({RECIPE_INGREDIENTS}),
    to_product AS ({build_shortest_name_query(MARKET_PRICES, "product_id", "product_name")}),
    linked AS (
        SELECT *, row_number() OVER (PARTITION BY recipe_id, product_id) AS mention
        FROM used LEFT JOIN to_product USING (ingredient))
    SELECT recipe_id, count(*)::INT AS ingredient_count,
           count(DISTINCT product_id)::INT AS product_count,
           round(coalesce(sum(price_per_unit) FILTER (mention = 1), 0), 2) AS market_cost,
           coalesce(list_sort(list(ingredient) FILTER (product_id IS NULL)), []) AS unavailable
    FROM linked GROUP BY recipe_id"""

MARKET_SHOPPING_LISTS = build_shopping_lists_query(MARKET_PRICES)


def build_cookable_recipes_query(inventory_query: str, key_col: str) -> str:
    """Build a query for the top five recipes per inventory, using a cross join with all recipes.

    `inventory_query` must return `key_col` and a `stock` array of available ingredients.
    """
    return f"""
    WITH needs AS MATERIALIZED (
        SELECT recipe_id, nutrition_score,
               list_filter(basket, lambda i: i NOT IN ('salt', 'black pepper', 'water')) AS needed
        FROM ({RECIPES_WITH_SETS})),
    stocks AS MATERIALIZED ({inventory_query}),
    tried AS (
        SELECT *, list_filter(needed, lambda i: NOT list_contains(stock, i)) AS missing
        FROM stocks, needs WHERE list_has_any(stock, needed))
    SELECT {key_col},
           (row_number() OVER (
               PARTITION BY {key_col} ORDER BY len(missing), nutrition_score DESC, recipe_id))::INT
               AS position,
           recipe_id, nutrition_score, missing
    FROM tried WHERE len(missing) <= 2 QUALIFY position <= 5"""


PANTRY_RECIPES = build_cookable_recipes_query(
    f"SELECT DISTINCT request_id, {normalised_set_expr('base_ingredients')} AS stock FROM plan_requests",
    "request_id",
)

PRODUCT_INGREDIENTS = f"""
    FROM (SELECT DISTINCT ingredient, {WORDS.format("ingredient")} AS needed FROM ({RECIPE_INGREDIENTS}))
    JOIN (SELECT product_id, {WORDS.format("product_name")} AS words FROM market_products)
      ON len(needed) > 0 AND list_has_all(words, needed)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY len(needed) DESC, ingredient) = 1"""

MARKET_ORDER_RECIPES = build_cookable_recipes_query(
    f"""
    SELECT order_id, list(ingredient) AS stock
    FROM market_order_products JOIN ({PRODUCT_INGREDIENTS}) USING (product_id) GROUP BY order_id""",
    "order_id",
)
