"""DuckDB reference queries for testing the training data preparation jobs."""

from larder.operators.labels import MODEL_FEATURES
from larder.plans.recipes_sql import RECIPE_DATASET, SCORED_RECIPES

RECIPE_QUALITY_LABELS = f"""
    WITH scored AS ({SCORED_RECIPES}),
    sorted AS (
        SELECT list(nutrition_score ORDER BY nutrition_score) AS g,
               list(affordability_score ORDER BY affordability_score) AS a,
               1 + 7 * (count(*) - 1) // 10 AS i, least(i + 1, count(*)) AS j,
               7 * (count(*) - 1) % 10 / 10 AS part
        FROM scored),
    thresholds AS MATERIALIZED (
        SELECT g[i] + (g[j] - g[i]) * part AS nutrition_threshold,
               a[i] + (a[j] - a[i]) * part AS affordability_threshold
        FROM sorted)
    SELECT recipe_id,
           (nutrition_score >= nutrition_threshold
            AND affordability_score >= affordability_threshold)::INT AS target,
           nutrition_threshold, affordability_threshold, avg(target) OVER () AS positive_share
    FROM scored, thresholds"""

RECIPE_MODEL_FEATURES = f"""
    SELECT recipe_id,
           {", ".join(f"coalesce({f}::DOUBLE, avg({f}) OVER ()) AS {f}" for f in MODEL_FEATURES)},
           target
    FROM ({RECIPE_DATASET}) JOIN ({RECIPE_QUALITY_LABELS}) USING (recipe_id)"""

TRAINING_ROW_NUMBERS = f"""
    WITH labelled AS ({RECIPE_QUALITY_LABELS}),
    classes AS (
        SELECT target, count(*) AS m, (sum(count(*)) OVER ())::BIGINT AS n, (3 * n + 9) // 10 AS t
        FROM labelled GROUP BY target),
    quotas AS (
        SELECT target, t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, target)
                                     <= t - sum(t * m // n) OVER ())::INT AS places
        FROM classes)
    SELECT recipe_id, target,
           row_number() OVER (PARTITION BY target ORDER BY md5(recipe_id || '-split-42'), recipe_id)
               - 1 - places AS number
    FROM labelled JOIN quotas USING (target)"""

RECIPE_SPLIT = f"""
    SELECT recipe_id, target, IF(number < 0, 'test', 'train') AS subset FROM ({TRAINING_ROW_NUMBERS})"""

RECIPE_FOLDS = f"""
    SELECT recipe_id, target, (number % 5)::INT AS fold
    FROM ({TRAINING_ROW_NUMBERS}) WHERE number >= 0"""

RECIPE_CLASS_BALANCE = f"""
    SELECT coalesce(subset, 'all') AS subset, count(*) FILTER (target = 0) AS negatives,
           count(*) FILTER (target = 1) AS positives, avg(target) AS positive_share
    FROM ({RECIPE_SPLIT}) split GROUP BY ROLLUP (split.subset)"""

EXAMPLES = f"""
    SELECT * FROM ({RECIPE_MODEL_FEATURES}) JOIN ({RECIPE_SPLIT}) USING (recipe_id, target)"""

SCALED_FEATURE_COLUMNS = ", ".join(
    f"""({f} - avg({f}) FILTER (subset = 'train') OVER ())
        / coalesce(nullif(stddev_pop({f}) FILTER (subset = 'train') OVER (), 0), 1) AS {f}"""
    for f in MODEL_FEATURES
)

SCALED_MODEL_FEATURES = (
    f"SELECT recipe_id, subset, target, {SCALED_FEATURE_COLUMNS} FROM ({EXAMPLES})"
)
