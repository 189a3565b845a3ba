"""DuckDB reference queries used to test the update jobs."""

from larder.plans.recipes_sql import RECIPE_DATASET

RECIPE_DATASET_REFRESH = f"""
    WITH early_recipes AS (SELECT * FROM raw_recipes WHERE submitted < DATE '2024-07-01'),
    early_reviews AS (SELECT * FROM raw_interactions WHERE received_at < TIMESTAMP '2024-07-01'),
    earlier AS (
        WITH raw_recipes AS (FROM early_recipes), raw_interactions AS (FROM early_reviews)
        {RECIPE_DATASET})
    SELECT recipe_id, earlier.review_count IS NULL AS inserted,
           earlier.nutrition_score AS old_nutrition_score, earlier.avg_rating AS old_avg_rating,
           earlier.review_count AS old_review_count,
           later.nutrition_score, later.avg_rating, later.review_count, later.popularity_score
    FROM ({RECIPE_DATASET}) later LEFT JOIN earlier USING (recipe_id)"""

PROFILE_SAVES = """
    SELECT DISTINCT user_id, save_id, saved_at,
           IF(NOT isnan(max_budget), max_budget, 50) AS max_budget,
           IF(NOT isnan(min_nutrition), min_nutrition, 70) AS min_nutrition,
           coalesce(max_prep_time, 60) AS max_prep_time,
           coalesce(dietary_restrictions, []) AS dietary_restrictions,
           coalesce(preferred_ingredients, []) AS preferred_ingredients,
           coalesce(avoid_ingredients, []) AS avoid_ingredients
    FROM user_profiles"""

USER_PROFILE_UPSERT = f"""
    SELECT * EXCLUDE (saved_at) FROM ({PROFILE_SAVES})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC, save_id DESC) = 1"""
