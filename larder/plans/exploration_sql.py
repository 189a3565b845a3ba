"""DuckDB reference queries used to test the exploration jobs."""

from larder.plans.recipes_sql import RECIPE_DATASET

MAIN_FEATURES = """'nutrition_score', 'price_per_serving', 'affordability_score', 'prep_time',
          'time_efficiency', 'popularity_score'"""

FEATURE_VALUES = f"""
    FROM (SELECT recipe_id, COLUMNS(* EXCLUDE (recipe_id, recipe_name))::DOUBLE
          FROM ({RECIPE_DATASET}))
    UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (recipe_id))))"""

SUMMARY_STATISTICS = """
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
    median(v) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max_value,
    CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS skewness"""

RECIPE_EXPLORATION = f"""
    SELECT feature, count(v) AS value_count, {SUMMARY_STATISTICS}, count(*) - count(v) AS missing,
           100 * missing / count(*) AS missing_percent
    FROM ({FEATURE_VALUES}) GROUP BY feature"""

RECIPE_TABLE_VALIDATION = f"""
    SELECT column_name, column_name != 'recipe_name' AS is_numeric, count(*) AS row_count,
           count(*) - count(v) AS missing, 100 * missing / count(*) AS missing_percent,
           count(*) FILTER (column_name != 'recipe_name' AND v IN ('inf', '-inf'))
               AS infinite_count,
           count(DISTINCT v) <= 1 AS is_constant, true AS table_valid
    FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM ({RECIPE_DATASET}))
          UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
    GROUP BY column_name"""

RECIPE_MISSING_VALUES = f"""
    SELECT column_name, missing, missing_percent
    FROM ({RECIPE_TABLE_VALIDATION}) WHERE missing > 0"""

RECIPE_CORRELATIONS = f"""
    WITH placed AS (
        SELECT *, list_position(
            [{MAIN_FEATURES}, 'calories', 'protein', 'carbohydrates', 'fat', 'sugar', 'sodium'],
            feature) AS i
        FROM ({FEATURE_VALUES})),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, a.i AS ia, b.i AS ib,
               count(a.v + b.v) AS pair_count,
               IF(isfinite(corr(a.v, b.v)), corr(a.v, b.v), NULL) AS correlation
        FROM placed a JOIN placed b ON a.recipe_id = b.recipe_id AND a.i > b.i GROUP BY ALL)
    SELECT feature_a, feature_b, pair_count, correlation,
           [ia, ib] IS NOT DISTINCT FROM (
               SELECT [ia, ib] FROM pairs WHERE ia <= 6 AND correlation < 0.99
               ORDER BY correlation DESC, ib, ia LIMIT 1) AS is_strongest
    FROM pairs"""


def histograms(
    values_query: str, num_bins: int, feature_alias: str, count_alias: str
) -> str:
    """Build a query that computes an equal-width histogram of `v` for each `feature`."""
    return f"""
    WITH present AS (SELECT * FROM ({values_query}) WHERE v IS NOT NULL),
    ranges AS (
        SELECT feature, min(v) - IF(min(v) = max(v), 0.5e0, 0) AS lo,
               max(v) + IF(min(v) = max(v), 0.5e0, 0) AS hi
        FROM present GROUP BY feature),
    binned AS (
        SELECT feature, least({num_bins - 1}, floor({num_bins} * (v - lo) / (hi - lo) + 1e-9)) AS b, v
        FROM present JOIN ranges USING (feature))
    SELECT feature AS {feature_alias}, b::INT AS bin, lo + b * (hi - lo) / {num_bins} AS bin_start,
           (hi - lo) / {num_bins} AS bin_width, count(v) AS {count_alias}
    FROM (SELECT *, unnest(range({num_bins})) AS b FROM ranges) LEFT JOIN binned USING (feature, b)
    GROUP BY ALL"""


RECIPE_HISTOGRAMS = histograms(
    f"SELECT * FROM ({FEATURE_VALUES}) WHERE feature IN ({MAIN_FEATURES})",
    30,
    "feature",
    "recipe_count",
)

VALUES_WITH_IQR_BOUNDS = f"""
    SELECT *, q25 - 1.5e0 * (q75 - q25) AS lo, q75 + 1.5e0 * (q75 - q25) AS hi,
           CASE WHEN v < lo - 1e-9 THEN 'low' WHEN v > hi + 1e-9 THEN 'high' END AS side
    FROM (SELECT *, quantile_cont(v, 0.25) OVER each AS q25, median(v) OVER each AS median,
                 quantile_cont(v, 0.75) OVER each AS q75
          FROM ({FEATURE_VALUES})
          WHERE feature IN ('nutrition_score', 'price_per_serving', 'prep_time', 'calories')
            AND v IS NOT NULL
          WINDOW each AS (PARTITION BY feature))"""

RECIPE_BOXPLOTS = f"""
    SELECT feature, q25, median, q75,
           least(q25, min(v) FILTER (side IS NULL)) AS whisker_low,
           greatest(q75, max(v) FILTER (side IS NULL)) AS whisker_high,
           count(*) FILTER (side = 'low') AS outliers_low,
           count(*) FILTER (side = 'high') AS outliers_high
    FROM ({VALUES_WITH_IQR_BOUNDS}) GROUP BY feature, q25, median, q75"""

RECIPE_OUTLIERS = f"""
    SELECT feature, recipe_id, v AS feature_value, side, IF(side = 'low', lo, hi) AS fence
    FROM ({VALUES_WITH_IQR_BOUNDS}) WHERE side IS NOT NULL"""
