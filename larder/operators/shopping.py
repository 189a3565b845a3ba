"""Build shopping lists for recipes and meal plans, and match purchased products to recipes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.functions.lists import normalize_string_set
from larder.functions.sql import array, assign, named_columns, text
from larder.operators.coverage import find_best_covered_sets
from larder.operators.joins import join_lookup
from larder.operators.names import match_longest_phrases, match_shortest_names
from larder.runtime import stage


def find_missing_ingredients(
    meals: DataFrame, baskets: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each `ingredient` used by a request's meals but absent from its `base_ingredients`.

    `meal_count` is the number of meals that use it and `first_meal` is the earliest. Meals whose
    recipe has no basket are skipped. Top recipes appear in most plans, so their IDs are hot keys.
    """
    meal_ingredients = join_lookup(
        meals, baskets.select("recipe_id", "basket"), ["recipe_id"]
    ).selectExpr(
        "request_id", "user_id", "meal_number", "explode(basket) AS ingredient"
    )
    available = requests.selectExpr(
        "request_id",
        f"explode({normalize_string_set('base_ingredients')}) AS ingredient",
    )
    required = meal_ingredients.groupBy(*available.columns).agg(
        *named_columns(
            user_id="max(user_id)",
            meal_count="int(count(*))",
            first_meal="min(meal_number)",
        )
    )
    return required.join(available.distinct(), available.columns, "left_anti")


def match_products(ingredients: DataFrame, priced_products: DataFrame) -> DataFrame:
    """Left join each `ingredient` to the product with the shortest name containing its words.

    Ingredients are deduplicated first, so each is matched once however many lists it appears in.
    """
    catalog = stage(
        priced_products.select(
            "product_id", "product_name", "department", "price_per_unit"
        )
    )
    phrases = stage(ingredients.selectExpr("ingredient AS phrase").distinct())
    matches = match_shortest_names(phrases, catalog, "product_id", "product_name").join(
        catalog, "product_id"
    )
    return join_lookup(
        ingredients,
        matches.withColumnRenamed("phrase", "ingredient"),
        ["ingredient"],
        "left",
    )


def compute_recipe_costs(baskets: DataFrame, priced_products: DataFrame) -> DataFrame:
    """Compute each recipe's `market_cost` (one unit per product) and `unavailable` ingredients.

    A product matched to several of a recipe's ingredients is counted once.
    """
    ingredients = baskets.selectExpr("recipe_id", "explode(basket) AS ingredient")
    per_recipe = match_products(ingredients, priced_products).groupBy("recipe_id")
    carts = per_recipe.agg(
        *named_columns(
            ingredient_count="int(count(*))",
            cart="collect_set(nvl2(product_id, struct(product_id, price_per_unit), NULL))",
            unavailable="sort_array(collect_list(nvl2(product_id, NULL, ingredient)))",
        )
    )
    total_cost = "aggregate(cart.price_per_unit, 0D, (sum, price) -> sum + price)"
    return assign(
        carts, product_count="size(cart)", market_cost=f"round({total_cost}, 2)"
    ).select(
        "recipe_id", "ingredient_count", "product_count", "market_cost", "unavailable"
    )


def map_orders_to_ingredients(
    products: DataFrame, order_lines: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Map order lines to `basket_id` and `item`, the recipe ingredient matching the product name.

    Lines whose product is unknown or matches no ingredient are dropped.
    """
    phrases = stage(recipes.selectExpr("explode(basket) AS phrase").distinct())
    product_ingredients = match_longest_phrases(
        phrases, products, "product_id", "product_name"
    )
    matched_lines = join_lookup(
        order_lines.select("order_id", "product_id").distinct(),
        product_ingredients,
        ["product_id"],
    )
    return matched_lines.selectExpr("order_id AS basket_id", "phrase AS item")


def find_cookable_recipes(
    inventory: DataFrame,
    recipes: DataFrame,
    top_k: int,
    max_missing: int,
    staples: Sequence[str],
) -> DataFrame:
    """Return the top recipes per `basket_id`, by fewest missing ingredients, then best nutrition.

    Each recipe must use at least one `item` from that basket's inventory; the ingredients it lacks
    are listed in `missing`. `staples` count as neither matched nor missing.
    """
    staples_expr = normalize_string_set(array(map(text, ["", *staples])))
    requirements = assign(
        recipes, items=f"array_except(basket, {staples_expr})", rank="-nutrition_score"
    )
    matches = find_best_covered_sets(
        inventory, requirements, ["rank", "recipe_id"], top_k, max_missing
    )
    scored = assign(matches, nutrition_score="-rank")
    return scored.select(
        "basket_id", "position", "recipe_id", "nutrition_score", "missing"
    )
