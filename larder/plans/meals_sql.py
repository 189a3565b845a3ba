"""Brute-force DuckDB reference queries used to test the meal-plan jobs."""

from larder.plans.baskets_sql import RECIPE_BASKETS, normalised_set_expr, listed
from larder.plans.loads_sql import PRODUCT_PRICE_LOAD, build_shortest_name_query
from larder.plans.recipes_sql import SCORED_RECIPES
from larder.plans.updates_sql import PROFILE_SAVES, USER_PROFILE_UPSERT

STRICT_FILTER = """price_per_serving <= max_budget AND nutrition_score >= min_nutrition
            AND prep_time <= max_prep_time"""
RELAXED_FILTER = "price_per_serving <= 1.5e0 * max_budget AND nutrition_score >= 0.7e0 * min_nutrition"

REQUESTS = """
    SELECT DISTINCT request_id, user_id, requested_at, coalesce(plan_days, 7) AS plan_days
    FROM plan_requests"""

MATCHED_REQUESTS = (
    f"SELECT * FROM ({REQUESTS}) JOIN ({USER_PROFILE_UPSERT}) USING (user_id)"
)


def build_shortlists_query(
    requests_query: str,
    recipes_query: str = SCORED_RECIPES,
    filter_expr: str = "true",
    score_expr: str = "nutrition_score",
) -> str:
    """Build a query for each request's top candidates, using a cross join with all recipes."""
    return f"""
    WITH served AS ({requests_query}), recipes AS ({recipes_query}),
    graded AS (
        SELECT request_id, plan_days, recipe_id, {score_expr} AS merit,
               CASE WHEN {STRICT_FILTER} THEN 1 WHEN {RELAXED_FILTER} THEN 2 ELSE 3 END AS tier
        FROM served, recipes WHERE {filter_expr}
        QUALIFY tier = min(tier) OVER (PARTITION BY request_id)),
    leading_candidates AS (
        SELECT request_id, recipe_id, tier,
               (row_number() OVER (PARTITION BY request_id ORDER BY merit DESC, recipe_id))::INT
                   AS position
        FROM graded QUALIFY position <= 2 * plan_days::BIGINT)
    SELECT *
    FROM leading_candidates JOIN served USING (request_id) JOIN recipes USING (recipe_id)"""


def build_meal_selection_query(shortlists_query: str) -> str:
    """Build a query that greedily selects meals in shortlist order within the calorie budget."""
    return f"""
    WITH RECURSIVE shortlisted AS MATERIALIZED ({shortlists_query}),
    walk(request_id, position, meal_number, allowance, taken) AS (
        SELECT DISTINCT request_id, 0, 0, 2000e0 * plan_days, false FROM shortlisted
        UNION ALL
        SELECT s.request_id, s.position, meal_number + (calories <= allowance)::INT,
               allowance - IF(calories <= allowance, calories, 0), calories <= allowance
        FROM walk
        JOIN shortlisted s ON s.request_id = walk.request_id AND s.position = walk.position + 1
        WHERE meal_number < plan_days)
    SELECT * FROM walk JOIN shortlisted USING (request_id, position) WHERE taken"""


MEAL_PLANS = f"""
    SELECT request_id, meal_number, user_id, tier, recipe_id, nutrition_score, price_per_serving,
           calories
    FROM ({build_meal_selection_query(build_shortlists_query(MATCHED_REQUESTS))})"""

EXAMPLE_REQUEST = """
    SELECT 1 AS request_id, 7 AS plan_days,
           40 AS max_budget, 75 AS min_nutrition, 45 AS max_prep_time"""

EXAMPLE_MEAL_PLAN = f"""
    SELECT meal_number, tier, recipe_id, recipe_name, nutrition_score, price_per_serving, prep_time,
           calories, nutrition_score / 100 AS predicted_score
    FROM ({build_meal_selection_query(build_shortlists_query(EXAMPLE_REQUEST))})"""

PLAN_CANDIDATES = f"""
    SELECT user_id, count(*) FILTER ({STRICT_FILTER}) AS strict_count,
           count(*) FILTER ({RELAXED_FILTER}) AS relaxed_count,
           CASE WHEN strict_count > 0 THEN 1 WHEN relaxed_count > 0 THEN 2 ELSE 3 END AS tier,
           [strict_count, relaxed_count, count(*)][tier] AS candidate_count
    FROM ({USER_PROFILE_UPSERT}), ({SCORED_RECIPES}) GROUP BY user_id"""

PLAN_SHORTLISTS = f"""
    SELECT request_id, position, user_id, tier, recipe_id, nutrition_score / 100 AS predicted_score
    FROM ({build_shortlists_query(MATCHED_REQUESTS)})"""

MEAL_PLAN_SUMMARIES = f"""
    SELECT request_id, user_id, plan_days, count(recipe_id)::INT AS meal_count,
           coalesce(sum(price_per_serving), 0) AS total_cost,
           avg(nutrition_score) AS mean_nutrition,
           coalesce(sum(calories), 0) AS total_calories,
           IF(plan_days >= 1, total_calories / plan_days, NULL) AS calories_per_day
    FROM ({MATCHED_REQUESTS}) LEFT JOIN ({MEAL_PLANS}) USING (request_id, user_id)
    GROUP BY request_id, user_id, plan_days"""


def build_shopping_lists_query(prices_query: str) -> str:
    """Build a query that lists each plan's missing ingredients with matching products and prices."""
    return f"""
    WITH used AS MATERIALIZED (
        SELECT request_id, user_id, meal_number, unnest(basket) AS ingredient
        FROM ({MEAL_PLANS}) JOIN ({RECIPE_BASKETS}) USING (recipe_id)),
    at_hand AS (
        SELECT request_id, unnest({normalised_set_expr("base_ingredients")}) AS ingredient FROM plan_requests),
    to_product AS ({build_shortest_name_query(prices_query, "product_id", "product_name")})
    SELECT request_id, user_id, ingredient, count(*)::INT AS meal_count,
           min(meal_number) AS first_meal, product_id, product_name, department, price_per_unit
    FROM used ANTI JOIN at_hand USING (request_id, ingredient)
    LEFT JOIN to_product USING (ingredient)
    GROUP BY ALL"""


MEAL_PLAN_SHOPPING_LISTS = build_shopping_lists_query(PRODUCT_PRICE_LOAD)

PLAN_UNKNOWN_USERS = f"""
    SELECT request_id, user_id, IF(user_id IS NULL, 'no_user', 'no_profile') AS reason
    FROM ({REQUESTS}) ANTI JOIN user_profiles USING (user_id)"""

PROFILES_WITH_SETS = f"""
    SELECT *, {normalised_set_expr("dietary_restrictions")} AS diets, {normalised_set_expr("avoid_ingredients")} AS avoided,
           {normalised_set_expr("preferred_ingredients")} AS preferred
    FROM ({USER_PROFILE_UPSERT})"""

MATCHED_REQUESTS_WITH_SETS = (
    f"SELECT * FROM ({REQUESTS}) JOIN ({PROFILES_WITH_SETS}) USING (user_id)"
)

RECIPES_WITH_SETS = f"""
    SELECT scored.*, {listed("ingredients")} AS basket, {listed("tags")} AS tag_set
    FROM ({SCORED_RECIPES}) scored JOIN raw_recipes ON id = recipe_id"""

DIETARY_FILTER = """list_has_all(tag_set, diets)
             AND (len(avoided) = 0 OR (len(basket) > 0 AND NOT list_has_any(basket, avoided)))"""

MEAL_PLANS_WITH_EXCLUSIONS = f"""
    SELECT request_id, meal_number, user_id, tier, recipe_id,
           len(list_intersect(basket, preferred))::INT AS preferred_count
    FROM ({build_meal_selection_query(build_shortlists_query(MATCHED_REQUESTS_WITH_SETS, RECIPES_WITH_SETS, DIETARY_FILTER))})"""

PREFERRED_RECIPE_SEARCH = f"""
    SELECT user_id, ingredient,
           (row_number() OVER (
               PARTITION BY user_id, ingredient ORDER BY nutrition_score DESC, recipe_id))::INT
               AS position,
           recipe_id, nutrition_score, price_per_serving, calories
    FROM (SELECT *, unnest(preferred) AS ingredient FROM ({PROFILES_WITH_SETS}))
    JOIN (SELECT *, unnest(basket) AS ingredient FROM ({RECIPES_WITH_SETS})) USING (ingredient)
    WHERE {STRICT_FILTER} AND {DIETARY_FILTER}
    QUALIFY position <= 5"""

MATCHED_REQUESTS_AS_OF = f"""
    SELECT * FROM ({REQUESTS}) JOIN ({PROFILE_SAVES}) USING (user_id) WHERE saved_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, save_id DESC) = 1"""

MEAL_PLAN_REPLAY = f"""
    SELECT request_id, meal_number, user_id, save_id, tier, recipe_id
    FROM ({build_meal_selection_query(build_shortlists_query(MATCHED_REQUESTS_AS_OF))})"""
