"""Meal plans that respect dietary restrictions and avoided ingredients.

Diet combinations have low cardinality, so recipes are searched separately for each. Avoided
ingredient lists can be unique per user, so the search over-fetches candidates and filters them
afterwards. Queries left with too few results fall back to a bitmap index of the ranked recipes,
which uses tags and ingredients as its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.functions.lists import normalize_string_set
from larder.functions.sql import assign
from larder.operators.baskets import join_subsets
from larder.operators.joins import join_lookup
from larder.operators.meal_plans import (
    ITEM_FIELDS,
    MEAL_COLUMNS,
    SHORTLIST_LENGTH,
    TIER_LIMITS,
    Planner,
    TierSearch,
    recipe_index,
)
from larder.operators.profiles import LIMIT_COLUMNS
from larder.runtime import materialise, stage

EXTRA_CANDIDATES = 32

# Normalised entries are never empty, so the empty string is a safe sentinel for two cases: a diet
# that every recipe matches, and the unknown ingredients of a recipe without a parseable list.
_EMPTY_STRING = "''"


def _prefix_terms(array_expr: str, prefix: str) -> str:
    return f"transform({array_expr}, entry -> concat('{prefix}:', entry))"


def with_dietary_preferences(profiles: DataFrame) -> DataFrame:
    """Add a profile's three lists as the normalised sets `diets`, `avoided` and `preferred`."""
    normalised = assign(
        profiles,
        diets=f"array_prepend({normalize_string_set('dietary_restrictions')}, {_EMPTY_STRING})",
        avoided=normalize_string_set("avoid_ingredients"),
        preferred=normalize_string_set("preferred_ingredients"),
    )
    avoided_with_sentinel = (
        f"IF(size(avoided) > 0, array_prepend(avoided, {_EMPTY_STRING}), avoided)"
    )
    return assign(normalised, avoided=avoided_with_sentinel)


class DietPlanner(Planner):
    """Meal planner that applies dietary restrictions and excludes avoided ingredients.

    Recipes need the sets `tag_set` and `basket`. Profiles come from `with_dietary_preferences`.
    """

    wish_columns = (*Planner.wish_columns, "diets", "avoided")
    carried = ("basket",)
    terms = f"concat({_prefix_terms('tag_set', 'tag')}, {_prefix_terms('basket', 'ingredient')})"
    required, excluded = _prefix_terms("diets", "tag"), _prefix_terms(
        "avoided", "ingredient"
    )

    def __init__(
        self, recipes: DataFrame, profiles: DataFrame, score: str = "nutrition_score"
    ):
        super().__init__(_with_empty_sentinels(recipes), profiles, score)

    def _search_for(self, profiles: DataFrame) -> TierSearch:
        """Build a search with one row per recipe and diet combination that it satisfies."""
        diets = profiles.select("diets").distinct()
        matching_recipes = join_subsets(self._recipes, "tag_set", diets, "diets")
        baskets = self._recipes.select("recipe_id", "basket")
        return TierSearch(
            matching_recipes, profiles, self._score, same=["diets"], details=baskets
        )

    def _shortlist(
        self, queries: DataFrame, max_length: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        overfetch_queries = assign(
            queries, wanted=f"2 * {SHORTLIST_LENGTH} + {EXTRA_CANDIDATES}"
        )
        candidates = self._search.first_tier(
            overfetch_queries, 2 * max_length + EXTRA_CANDIDATES
        )
        allowed = "filter(best, item -> NOT arrays_overlap(item.basket, avoided))"
        top_allowed = f"slice({allowed}, 1, int(least({SHORTLIST_LENGTH}, size(best))))"
        fields = ", ".join(f"item.{field} AS {field}" for field in ITEM_FIELDS)
        shortlist = f"transform({top_allowed}, item -> struct({fields}))"
        results = materialise(
            assign(candidates, shortlist=shortlist, is_all="size(best) < wanted").drop(
                "best", "wanted"
            )
        )
        is_complete = (
            f"size(shortlist) = {SHORTLIST_LENGTH} OR is_all AND size(shortlist) > 0"
        )
        incomplete = results.where(f"NOT ({is_complete})").select(
            *queries.columns, "tier"
        )
        return results.where(is_complete).drop("is_all"), (
            [] if incomplete.isEmpty() else [incomplete]
        )


def top_recipes_by_preferred_ingredient(
    recipes: DataFrame, profiles: DataFrame, top_n: int
) -> DataFrame:
    """Return the most nutritious recipes containing each user's preferred `ingredient`.

    Recipes must meet the user's stated limits, match their diets and contain no avoided ingredient,
    so there may be fewer than `top_n` or none. Identical queries are deduplicated across users.
    """
    keys = [*LIMIT_COLUMNS, "diets", "avoided", "ingredient"]
    user_queries = assign(profiles, ingredient="explode(preferred)").select(
        "user_id", *keys
    )
    unique_queries = stage(
        assign(
            user_queries.select(*keys).distinct(), query="monotonically_increasing_id()"
        )
    )
    index_queries = unique_queries.selectExpr(
        "query",
        f"{max(top_n, 1)}L AS wanted",
        f"slice({TIER_LIMITS}, 1, 1) AS alternatives",
        f"concat({DietPlanner.required}, {_prefix_terms('array(ingredient)', 'ingredient')}) AS required",
        f"{DietPlanner.excluded} AS excluded",
    )
    index = recipe_index(
        _with_empty_sentinels(recipes),
        index_queries,
        "nutrition_score",
        DietPlanner.terms,
    )
    ranked = index.search(index_queries).selectExpr(
        "query",
        "row_number() OVER (PARTITION BY query ORDER BY rank) AS position",
        "item.*",
    )
    top_recipes = unique_queries.join(ranked.where(f"position <= {top_n}"), "query")
    return join_lookup(user_queries, top_recipes, keys).select(
        "user_id", "ingredient", "position", *MEAL_COLUMNS
    )


def _with_empty_sentinels(recipes: DataFrame) -> DataFrame:
    return assign(
        recipes,
        tag_set=f"array_prepend(tag_set, {_EMPTY_STRING})",
        basket=f"IF(size(basket) > 0, basket, array({_EMPTY_STRING}))",
    )
