"""Baskets: the ingredients of a recipe or the products of an order, as sorted sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.lists import normalize_string_set, entries
from larder.functions.sql import assign, named_columns
from larder.operators.joins import join_lookup
from larder.operators.ordering import add_row_numbers

INGREDIENT_SET = normalize_string_set(entries("ingredients"))
TAG_SET = normalize_string_set(entries("tags"))


def build_ingredient_baskets(raw_recipes_df: DataFrame) -> DataFrame:
    """Return each recipe's normalised ingredient set, dropping recipes with no ingredients."""
    # Exploding zero or one baskets drops the empty ones; a filter would parse each string twice.
    non_empty_expr = (
        f"explode(filter(array({INGREDIENT_SET}), found -> size(found) > 0))"
    )
    baskets_df = raw_recipes_df.selectExpr(
        "id AS recipe_id", f"{non_empty_expr} AS basket"
    )
    return assign(baskets_df, item_count="size(basket)")


def explode_ingredients(recipes_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each recipe's `basket` into one (`basket_id`, `item`) row per ingredient."""
    return recipes_df.selectExpr(
        "recipe_id AS basket_id", "explode(basket) AS item", *extra_cols
    )


def build_product_baskets(order_lines_df: DataFrame) -> DataFrame:
    """Aggregate order lines into a product set, item count and line count per order."""
    return order_lines_df.groupBy("order_id").agg(
        *named_columns(
            basket="sort_array(collect_set(product_id))",
            item_count="size(collect_set(product_id))",
            line_count="count(*)",
        )
    )


def select_product_items(order_lines_df: DataFrame) -> DataFrame:
    """Project order lines to (`basket_id`, `item`) rows."""
    return order_lines_df.selectExpr("order_id AS basket_id", "product_id AS item")


def build_vocabulary(basket_items_df: DataFrame) -> DataFrame:
    """Assign each distinct item a zero-based `item_index` in sorted order."""
    indexed_df = add_row_numbers(
        basket_items_df.select("item").distinct(), [], ["item"]
    )
    return indexed_df.selectExpr("item", "int(position - 1) AS item_index")


def encode(basket_items_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Encode each basket as its sorted item indices, i.e. a row of a sparse one-hot matrix."""
    indexed_df = join_lookup(basket_items_df, vocabulary_df, ["item"])
    return indexed_df.groupBy("basket_id").agg(
        *named_columns(item_indexes="sort_array(collect_list(item_index))")
    )


def join_subsets(
    df: DataFrame, superset_col: str, lookup_df: DataFrame, subset_col: str
) -> DataFrame:
    """Join `df` to `lookup_df` where `superset_col` contains the non-empty `subset_col`.

    Each subset uses its last item as the join key, so a plain equi-join compares a row only with
    subsets that share an item with it.
    """
    keyed_df = assign(lookup_df, _anchor=f"element_at({subset_col}, -1)")
    candidates_df = join_lookup(
        assign(df, _anchor=f"explode({superset_col})"), keyed_df, ["_anchor"]
    )
    is_subset = (
        f"forall({subset_col}, member -> array_contains({superset_col}, member))"
    )
    return candidates_df.where(is_subset).drop("_anchor")
