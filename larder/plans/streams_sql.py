"""DuckDB reference queries used to test the final output of the streaming jobs."""

from larder.plans.evaluation_sql import F1, PREDICTIONS
from larder.plans.loads_sql import PRODUCT_PRICE_LOAD
from larder.plans.meals_sql import MEAL_PLANS
from larder.plans.recipes_sql import (
    POPULARITY,
    RATINGS,
    RECIPE_COMPLEXITY,
    RECIPE_PRICE_ESTIMATES,
    build_nutrition_scores_query,
)
from larder.plans.updates_sql import USER_PROFILE_UPSERT

STREAM_RECIPE_RATINGS = f"""
    SELECT recipe_id, avg_rating, review_count, {POPULARITY} AS popularity_score, last_review_date
    FROM ({RATINGS})"""

STREAM_PRODUCT_PRICES = f"SELECT * EXCLUDE (product_name) FROM ({PRODUCT_PRICE_LOAD})"

STREAM_RECIPE_SCORING = f"""
    SELECT recipe_id, nutrition_score, price_per_serving, difficulty_encoded, beyond_maxima
    FROM ({build_nutrition_scores_query("year(submitted) < 2024")})
    JOIN ({RECIPE_PRICE_ESTIMATES}) USING (recipe_id)
    JOIN ({RECIPE_COMPLEXITY}) USING (recipe_id)"""

STREAM_USER_PROFILES = f"""
    SELECT user_id, save_id, save_count, * EXCLUDE (user_id, save_id, save_count)
    FROM ({USER_PROFILE_UPSERT})
    JOIN (SELECT user_id, count(DISTINCT save_id) AS save_count FROM user_profiles GROUP BY user_id)
        USING (user_id)"""

STREAM_MEAL_PLANS = f"SELECT * EXCLUDE (nutrition_score) FROM ({MEAL_PLANS})"

STREAM_DAILY_MODEL_METRICS = f"""
    SELECT model, scored_at::DATE AS score_date,
           count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
           count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
           count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
           count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives, {F1} AS f1_score
    FROM ({PREDICTIONS}) GROUP BY model, score_date"""
