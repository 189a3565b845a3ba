"""DuckDB reference queries used to test the recipe jobs."""

ENTRY = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
ENTRY_PATTERN = f"'(?s){ENTRY}'"
LIST_PATTERN = rf"'(?s)\s*\[\s*(?:{ENTRY}\s*(?:,\s*{ENTRY}\s*)*)?\]\s*'"

RECIPE_NUTRITION_PARSE = r"""
    WITH pieces AS (
        SELECT id, list_transform(string_split(trim(nutrition, '[]'), ','),
                                  lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')) AS p
        FROM raw_recipes),
    judged AS (
        SELECT id, p, p IS NULL OR len(list_filter(p, lambda x: NOT regexp_full_match(
            x, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'))) > 0 AS malformed
        FROM pieces),
    numbers AS (
        SELECT id, malformed, list_transform(
            list_concat(IF(malformed, [], p), ['0', '0', '0', '0', '0', '0', '0']),
            lambda x: IF(isfinite(TRY_CAST(x AS DOUBLE)), TRY_CAST(x AS DOUBLE), NULL)) AS v
        FROM judged)
    SELECT id AS recipe_id, v[1] AS calories, v[2] AS total_fat, v[3] AS sugar, v[4] AS sodium,
           v[5] AS protein, v[6] AS saturated_fat, v[7] AS carbohydrates, malformed
    FROM numbers"""


def build_imputation_query(fit_filter: str) -> str:
    """Build a query that imputes missing nutrients with medians of recipes matching `fit_filter`."""
    return f"""
    WITH parsed AS ({RECIPE_NUTRITION_PARSE}),
    basis AS (SELECT * FROM parsed JOIN raw_recipes ON id = recipe_id WHERE {fit_filter})
    SELECT recipe_id,
           coalesce(calories, (SELECT median(calories) FROM basis), 0) AS calories,
           coalesce(protein, (SELECT median(protein) FROM basis), 0) AS protein,
           coalesce(carbohydrates, (SELECT median(carbohydrates) FROM basis), 0) AS carbohydrates,
           coalesce(total_fat, (SELECT median(total_fat) FROM basis), 0) AS fat,
           coalesce(sugar, (SELECT median(sugar) FROM basis), 0) AS sugar,
           coalesce(sodium, (SELECT median(sodium) FROM basis), 0) AS sodium,
           (6 - list_count([calories, protein, carbohydrates, total_fat, sugar, sodium]))::INT
               AS imputed_count
    FROM parsed"""


CALORIE_POINTS = """
    CASE WHEN calories BETWEEN 300 AND 600 THEN 25
         WHEN calories < 300 THEN calories / 300 * 25
         ELSE (1200 - calories) / 600 * 25 END"""


def build_nutrition_scores_query(fit_filter: str) -> str:
    """Build a nutrition score query using medians and maxima of recipes matching `fit_filter`."""
    return f"""
    WITH filled AS ({build_imputation_query(fit_filter)}),
    tops AS (
        SELECT IF(max(protein) > 0, max(protein), 50) AS p, IF(max(fat) > 0, max(fat), 65) AS f,
               IF(max(sugar) > 0, max(sugar), 50) AS s, IF(max(sodium) > 0, max(sodium), 2300) AS n
        FROM filled JOIN raw_recipes ON id = recipe_id WHERE {fit_filter})
    SELECT recipe_id,
           least(greatest(protein / p * 25, 0), 25) AS protein_points,
           least(greatest(20 - fat / f * 20, 0), 20) AS fat_points,
           least(greatest(15 - sugar / s * 15, 0), 15) AS sugar_points,
           least(greatest(15 - sodium / n * 15, 0), 15) AS sodium_points,
           least(greatest({CALORIE_POINTS}, 0), 25) AS calorie_points,
           protein_points + fat_points + sugar_points + sodium_points + calorie_points
               AS nutrition_score,
           protein > p OR fat > f OR sugar > s OR sodium > n AS beyond_maxima
    FROM filled, tops"""


RECIPE_NUTRITION_IMPUTE = build_imputation_query("true")

RECIPE_NUTRITION_SCORES = (
    f"SELECT * EXCLUDE (beyond_maxima) FROM ({build_nutrition_scores_query('true')})"
)

RECIPE_PRICE_ESTIMATES = f"""
    WITH drawn AS (
        SELECT id, ('0x' || substr(md5(id || '-42'), 1, 8))::BIGINT / 4294967296e0 AS u,
               coalesce(regexp_full_match(ingredients, {LIST_PATTERN}), false) AS from_ingredients,
               len(regexp_extract_all(ingredients, {ENTRY_PATTERN})) AS n
        FROM raw_recipes)
    SELECT id AS recipe_id,
           round(IF(from_ingredients, greatest(2, least(8, n / 2)) + 2 * u - 1, 3 + 4 * u), 2)
               AS price_per_serving,
           from_ingredients
    FROM drawn"""

RECIPE_COMPLEXITY = f"""
    SELECT id AS recipe_id,
           IF(regexp_full_match(ingredients, {LIST_PATTERN}),
              len(regexp_extract_all(ingredients, {ENTRY_PATTERN})), 1) AS ingredient_count,
           IF(regexp_full_match(steps, {LIST_PATTERN}),
              len(regexp_extract_all(steps, {ENTRY_PATTERN})), 1) AS step_count,
           (ingredient_count + step_count) / 20 AS complexity_score,
           CASE WHEN minutes <= 15 AND ingredient_count + step_count <= 6 THEN 0
                WHEN minutes <= 30 AND ingredient_count + step_count <= 12 THEN 1
                WHEN minutes > 30 OR ingredient_count + step_count > 12 THEN 2
                ELSE 1 END AS difficulty_encoded
    FROM raw_recipes"""

RATINGS = """
    SELECT recipe_id, coalesce(avg(rating) FILTER (isfinite(rating)), 0) AS avg_rating,
           count(user_id) AS review_count, max(reviewed_at)::DATE AS last_review_date
    FROM raw_interactions GROUP BY recipe_id"""

POPULARITY = "least(greatest(avg_rating * ln(1 + review_count) / 5, 0), 1)"

SCORED_RECIPES = f"""
    SELECT recipe_id, name AS recipe_name, minutes::DOUBLE AS prep_time,
           calories, protein, carbohydrates, fat, sugar, sodium, nutrition_score, price_per_serving,
           1 / (1 + price_per_serving / 10) AS affordability_score,
           nutrition_score / (price_per_serving + 1) AS cost_efficiency,
           nutrition_score / nullif(minutes / 10 + 1, 0) AS time_efficiency
    FROM ({RECIPE_NUTRITION_IMPUTE})
    JOIN ({RECIPE_NUTRITION_SCORES}) USING (recipe_id)
    JOIN ({RECIPE_PRICE_ESTIMATES}) USING (recipe_id)
    JOIN raw_recipes ON id = recipe_id"""

RECIPE_DATASET = f"""
    SELECT recipe_id, recipe_name, prep_time, ingredient_count, step_count,
           calories, protein, carbohydrates, fat, sugar, sodium, nutrition_score, price_per_serving,
           affordability_score, cost_efficiency, time_efficiency, {POPULARITY} AS popularity_score,
           complexity_score, difficulty_encoded, avg_rating, review_count
    FROM (SELECT * REPLACE (coalesce(avg_rating, 0) AS avg_rating,
                            coalesce(review_count, 0) AS review_count)
          FROM ({SCORED_RECIPES})
          JOIN ({RECIPE_COMPLEXITY}) USING (recipe_id)
          LEFT JOIN ({RATINGS}) USING (recipe_id))"""

RECIPE_HEALTH_LABELS = f"""
    SELECT recipe_id, 0.6e0 * nutrition_score + 0.4e0 * (100 * affordability_score) AS health_score,
           (health_score > 70)::INT AS healthy,
           least(greatest(nutrition_score / price_per_serving, 0), 50) AS nutrition_per_price
    FROM ({SCORED_RECIPES})"""

RECIPE_FIXED_SCALE_SCORES = f"""
    SELECT recipe_id, fixed AS nutrition_score,
           1 / (1 + price_per_serving / 5) AS affordability_score,
           fixed / nullif(prep_time / 10 + 1, 0) AS time_efficiency,
           avg_rating * ln(1 + review_count) / 5 AS popularity_score,
           (ingredient_count + step_count) / 25 AS complexity_score
    FROM (SELECT *, least(greatest(protein / 40 * 25 + (20 - fat / 35 * 20) + (15 - sugar / 30 * 15)
                                   + (15 - sodium / 2000 * 15) + {CALORIE_POINTS}, 0), 100) AS fixed
          FROM ({RECIPE_DATASET}))"""
