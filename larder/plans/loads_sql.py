"""DuckDB reference queries used to test the load jobs."""

from larder.plans.baskets_sql import RECIPE_BASKETS
from larder.plans.exploration_sql import SUMMARY_STATISTICS
from larder.plans.loads import LINKS, SOURCE_TABLES
from larder.plans.recipes_sql import RATINGS, RECIPE_NUTRITION_PARSE

FOOD_NUTRIENT_LOAD = """
    SELECT fdc_id, description AS food_name,
           avg(amount) FILTER (name = 'Protein') AS protein,
           avg(amount) FILTER (name = 'Total lipid (fat)') AS fat,
           avg(amount) FILTER (name = 'Carbohydrate, by difference') AS carbs,
           avg(amount) FILTER (name = 'Energy') AS calories,
           avg(amount) FILTER (name = 'Fiber, total dietary') AS fiber,
           avg(amount) FILTER (name = 'Sugars, total') AS sugar,
           avg(amount) FILTER (name = 'Calcium, Ca') AS calcium,
           avg(amount) FILTER (name = 'Iron, Fe') AS iron,
           avg(amount) FILTER (name = 'Sodium, Na') AS sodium
    FROM food_nutrient JOIN nutrient ON nutrient_id = nutrient.id JOIN food USING (fdc_id)
    WHERE isfinite(amount) GROUP BY fdc_id, description"""

RECIPE_REVIEW_LOAD = f"""
    SELECT recipe_id, name AS recipe_name, minutes::DOUBLE AS prep_time, ingredients, steps,
           calories, protein, carbohydrates, total_fat AS fat, sugar, sodium,
           coalesce(avg_rating, 0) AS avg_rating, coalesce(review_count, 0) AS review_count
    FROM ({RECIPE_NUTRITION_PARSE}) LEFT JOIN ({RATINGS}) USING (recipe_id)
    JOIN raw_recipes ON id = recipe_id"""


def build_product_prices_query(products_table: str, order_lines_table: str) -> str:
    """Build a query for the purchase count and estimated unit price of each ordered product."""
    return f"""
    WITH ranges(department, lowest, highest) AS (
        VALUES ('dairy eggs', 2e0, 8e0), ('beverages', 1.5, 6), ('canned goods', 1, 4),
               ('meat seafood', 3, 15), ('bakery', 2, 7), ('frozen', 2, 10), ('pantry', 1, 6)),
    sold AS (
        SELECT product_id, product_name, department, count(*) AS purchase_frequency,
               coalesce(lowest, 1) AS low, coalesce(highest, 5) AS high,
               ('0x' || substr(md5(product_id || '-42'), 1, 8))::BIGINT / 4294967296e0 AS u
        FROM {products_table} JOIN {order_lines_table} USING (product_id) LEFT JOIN ranges USING (department)
        GROUP BY ALL)
    SELECT product_id, product_name, department, purchase_frequency,
           round((low + u * (high - low)) * greatest(0.5e0, 1 - purchase_frequency / 1000), 2)
               AS price_per_unit
    FROM sold"""


PRODUCT_PRICE_LOAD = build_product_prices_query("products", "order_products")

NUTRIENT_AMOUNT_REPAIR = """
    WITH finite AS (
        SELECT nutrient_id, avg(amount) AS mean, max(amount) AS high, min(amount) AS low
        FROM food_nutrient WHERE isfinite(amount) GROUP BY nutrient_id),
    judged AS (
        SELECT *, CASE WHEN mean IS NULL THEN 'zero' WHEN isfinite(amount) THEN 'none'
                       WHEN amount IS NULL OR isnan(amount) THEN 'mean'
                       WHEN amount > 0 THEN 'max' ELSE 'min' END AS repair
        FROM food_nutrient LEFT JOIN finite USING (nutrient_id))
    SELECT id, fdc_id, nutrient_id,
           CASE repair WHEN 'zero' THEN 0 WHEN 'none' THEN amount WHEN 'mean' THEN mean
                       WHEN 'max' THEN high ELSE low END AS amount,
           repair
    FROM judged"""

NUTRIENT_STATISTICS = f"""
    SELECT n.id AS nutrient_id, name AS nutrient_name, count(v) AS value_count,
           count(m.id) - count(v) AS missing, {SUMMARY_STATISTICS}
    FROM nutrient n
    LEFT JOIN (SELECT *, IF(isfinite(amount), amount, NULL) AS v FROM food_nutrient) m
        ON m.nutrient_id = n.id
    GROUP BY n.id, name"""

FIRST_REVIEW_PER_RECIPE = """
    SELECT recipe_id, user_id, rating, reviewed_at::DATE AS review_date,
           count(*) OVER (PARTITION BY recipe_id) AS row_count
    FROM (SELECT * REPLACE (IF(isnan(rating), NULL, rating) AS rating) FROM raw_interactions)
    QUALIFY row_number() OVER (
        PARTITION BY recipe_id ORDER BY reviewed_at, user_id NULLS LAST, rating NULLS LAST) = 1"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS row_count,
           count(*) - count(known) AS missing, 100 * missing / count(*) AS missing_percent,
           count(DISTINCT known) AS distinct_count
    FROM (SELECT column_name,
                 IF(column_name IN ('amount', 'rating'),
                    nullif(IF(v = '-0.0', '0.0', replace(v, '-nan', 'nan')), 'nan'), v) AS known
          FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
          UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
    GROUP BY column_name""" for table in SOURCE_TABLES)

SOURCE_JOIN_LOSSES = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table,
           (SELECT count(*) FROM {child}) AS child_rows,
           (SELECT count(*) FROM {parent}) AS parent_rows,
           count(*) AS orphan_rows, count(DISTINCT {child_key}) AS orphan_keys,
           (SELECT count(*) FROM {parent}
            WHERE {parent_key} NOT IN (SELECT {child_key} FROM {child})) AS childless_parents
    FROM {child} WHERE {child_key} NOT IN (SELECT {parent_key} FROM {parent})"""
    for child, child_key, parent, parent_key in LINKS
)

WORDS = r"list_distinct(regexp_extract_all(lower({}), '[\pL\pM\pN]+'))"


def build_shortest_name_query(lookup_query: str, key_col: str, name_col: str) -> str:
    """Build a query that matches each ingredient to the shortest name containing all its tokens.

    The enclosing query must define a `used` CTE with an `ingredient` column.
    """
    return f"""
        FROM (SELECT DISTINCT ingredient, {WORDS.format("ingredient")} AS needed FROM used)
        JOIN (SELECT *, {WORDS.format(name_col)} AS words FROM ({lookup_query}))
          ON len(needed) > 0 AND list_has_all(words, needed)
        QUALIFY row_number() OVER (PARTITION BY ingredient ORDER BY len(words), {key_col}) = 1"""


RECIPE_SOURCE_MERGE = f"""
    WITH used AS (SELECT recipe_id, unnest(basket) AS ingredient FROM ({RECIPE_BASKETS})),
         to_food AS ({build_shortest_name_query(FOOD_NUTRIENT_LOAD, "fdc_id", "food_name")}),
         to_product AS ({build_shortest_name_query(PRODUCT_PRICE_LOAD, "product_id", "product_name")})
    SELECT recipe_id, ingredient, fdc_id, protein, fat, carbs, calories, fiber, sugar, calcium,
           iron, sodium, product_id, price_per_unit
    FROM used LEFT JOIN to_food USING (ingredient) LEFT JOIN to_product USING (ingredient)"""
