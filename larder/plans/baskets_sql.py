"""DuckDB reference queries for testing the basket jobs, implemented with plain self-joins."""

from larder.plans.examples_sql import RECIPE_QUALITY_LABELS
from larder.plans.exploration_sql import histograms
from larder.plans.recipes_sql import ENTRY_PATTERN, LIST_PATTERN


def normalised_set_expr(list_expr: str) -> str:
    """Build SQL to trim, lowercase, deduplicate and sort a string list, dropping empty entries."""
    normalised = (
        f"list_transform(coalesce({list_expr}, []), lambda s: lower(trim(s, ' ')))"
    )
    return f"list_sort(list_distinct(list_filter({normalised}, lambda s: s != '')))"


def listed(column: str) -> str:
    """Build SQL to parse a list literal into a normalised set (empty if null or malformed)."""
    entries = rf"""list_transform(regexp_extract_all({column}, {ENTRY_PATTERN}),
                                  lambda e: regexp_replace(e[2:-2], '(?s)\\(.)', '\1', 'g'))"""
    return normalised_set_expr(
        f"IF(regexp_full_match({column}, {LIST_PATTERN}), {entries}, NULL)"
    )


def build_itemsets_query(lines_query: str, min_baskets: int = 1) -> str:
    """Build a query for frequent itemsets per `target` from distinct (target, id, item) rows."""
    return f"""
    WITH lines AS ({lines_query}),
    sizes AS (SELECT target, count(DISTINCT id) AS n FROM lines GROUP BY target),
    common AS (
        SELECT target, id, item FROM lines JOIN sizes USING (target)
        QUALIFY 100 * count(*) OVER (PARTITION BY target, item) >= greatest(n, 100 * {min_baskets})),
    occurrences AS (
        SELECT target, [item] AS itemset FROM common
        UNION ALL
        SELECT a.target, [a.item, b.item]
        FROM common a JOIN common b USING (target, id) WHERE a.item < b.item
        UNION ALL
        SELECT a.target, [a.item, b.item, c.item]
        FROM common a JOIN common b USING (target, id) JOIN common c USING (target, id)
        WHERE a.item < b.item AND b.item < c.item),
    counted AS (
        SELECT target, itemset, n, count(*) AS c, 50 * c >= n AND (10 * c >= n OR c >= 10) AS usual
        FROM occurrences JOIN sizes USING (target) GROUP BY target, itemset, n HAVING c >= {min_baskets})
    SELECT target, itemset, len(itemset)::INT AS item_count, c AS basket_count, c / n AS support, n
    FROM counted
    QUALIFY IF(bool_or(usual) OVER (PARTITION BY target),
               usual, item_count <= 2 AND 100 * c >= n)"""


def rules(lines_query: str, min_baskets: int = 1) -> str:
    """Build a query that mines rules per `target`, filters by lift and confidence, and ranks them."""
    return f"""
    WITH sets AS ({build_itemsets_query(lines_query, min_baskets)}),
    halves AS MATERIALIZED (
        SELECT *, [item] AS one, list_filter(itemset, lambda other: other != item) AS rest
        FROM (SELECT *, unnest(itemset) AS item FROM sets WHERE item_count > 1)),
    whole AS (
        SELECT target, basket_count, support, n, one, rest FROM halves
        UNION SELECT target, basket_count, support, n, rest, one FROM halves)
    SELECT whole.target, a.itemset AS antecedents, b.itemset AS consequents, whole.basket_count,
           whole.support, whole.basket_count / a.basket_count AS confidence,
           whole.basket_count * whole.n / (a.basket_count * b.basket_count) AS lift,
           whole.support - a.support * b.support AS leverage,
           (1 - b.support) / nullif(1 - confidence, 0) AS conviction,
           (row_number() OVER (ORDER BY lift DESC, antecedents, consequents))::INT AS rule_rank,
           array_to_string(antecedents, ', ') || ' -> ' || array_to_string(consequents, ', ')
               AS rule_text
    FROM whole
    JOIN sets a ON a.target = whole.target AND a.itemset = one
    JOIN sets b ON b.target = whole.target AND b.itemset = rest
    WHERE 5 * whole.basket_count * whole.n >= 6 * a.basket_count * b.basket_count
      AND 10 * whole.basket_count > 3 * a.basket_count"""


def build_suggestions_query(baskets_query: str, key: str, rules_query: str) -> str:
    """Build a query for the top five rules matching each basket, identified by `key`."""
    return f"""
    SELECT {key}, (row_number() OVER (PARTITION BY {key} ORDER BY rule_rank))::INT AS position,
           list_filter(consequents, lambda item: NOT list_contains(basket, item)) AS suggested,
           confidence, lift
    FROM (SELECT *, unnest(basket) AS held FROM ({baskets_query}))
    JOIN ({rules_query}) ON held = antecedents[1]
    WHERE list_has_all(basket, antecedents) AND NOT list_has_all(basket, consequents)
    QUALIFY position <= 5"""


RECIPE_BASKETS = f"""
    SELECT *, len(basket)::INT AS item_count
    FROM (SELECT id AS recipe_id, {listed("ingredients")} AS basket FROM raw_recipes)
    WHERE len(basket) > 0"""

INGREDIENT_LINES = f"""
    SELECT 0 AS target, recipe_id AS id, unnest(basket) AS item FROM ({RECIPE_BASKETS})"""

RECIPE_BASKET_ENCODING = f"""
    SELECT id AS recipe_id, list(number ORDER BY number) AS item_indexes,
           (max(max(number)) OVER () + 1)::INT AS vocabulary_size
    FROM (SELECT id, (dense_rank() OVER (ORDER BY item) - 1)::INT AS number
          FROM ({INGREDIENT_LINES}))
    GROUP BY id"""

INGREDIENT_ITEMSETS = (
    f"SELECT * EXCLUDE (target, n) FROM ({build_itemsets_query(INGREDIENT_LINES)})"
)

INGREDIENT_RULES = (
    f"SELECT * EXCLUDE (target, basket_count) FROM ({rules(INGREDIENT_LINES)})"
)

INGREDIENT_RULE_SUMMARY = f"""
    SELECT count(*) AS rule_count, avg(confidence) AS mean_confidence, avg(lift) AS mean_lift,
           min(rule_text) FILTER (rule_rank = 1) AS strongest_rule,
           min(support) FILTER (rule_rank = 1) AS strongest_support,
           min(confidence) FILTER (rule_rank = 1) AS strongest_confidence,
           min(lift) FILTER (rule_rank = 1) AS strongest_lift
    FROM ({INGREDIENT_RULES})"""

TOP_INGREDIENT_RULES = f"""
    SELECT rule_rank, rule_text, support, confidence, lift
    FROM ({INGREDIENT_RULES}) WHERE rule_rank <= 10"""

INGREDIENT_RULE_HISTOGRAMS = histograms(
    f"FROM ({INGREDIENT_RULES}) UNPIVOT (v FOR feature IN (support, confidence))",
    20,
    "measure",
    "rule_count",
)

LABELLED_LINES = f"""
    SELECT target, recipe_id AS id, unnest(basket) AS item
    FROM ({RECIPE_BASKETS}) JOIN ({RECIPE_QUALITY_LABELS}) USING (recipe_id)"""

INGREDIENT_RULES_BY_QUALITY = f"""
    SELECT target, antecedents, consequents, basket_count, support, confidence, lift
    FROM ({rules(LABELLED_LINES)})"""

TAGGED_LINES = f"""
    SELECT target, id, unnest({listed("ingredients")}) AS item
    FROM (SELECT *, unnest({listed("tags")}) AS target FROM raw_recipes)"""

INGREDIENT_RULES_BY_TAG = f"""
    SELECT target AS tag, antecedents, consequents, basket_count, support, confidence, lift
    FROM ({rules(TAGGED_LINES, 3)})"""

CONTRIBUTOR_LINES = f"""
    SELECT contributor_id AS target, id, unnest({listed("ingredients")}) AS item FROM raw_recipes"""

CONTRIBUTOR_ITEMSETS = f"""
    SELECT target AS contributor_id, * EXCLUDE (target, n)
    FROM ({build_itemsets_query(CONTRIBUTOR_LINES, 3)})"""

INGREDIENT_SUGGESTIONS = build_suggestions_query(
    f"SELECT DISTINCT request_id, {normalised_set_expr('base_ingredients')} AS basket FROM plan_requests",
    "request_id",
    INGREDIENT_RULES,
)

STORED_RULE_SUGGESTIONS = f"""
    SELECT row_number() OVER (ORDER BY rule_rank)::INT AS position, antecedents,
           list_filter(consequents, lambda item: NOT list_contains(base, item)) AS suggested,
           confidence, lift
    FROM (SELECT *, ['chicken', 'rice', 'broccoli'] AS base FROM ({INGREDIENT_RULES}))
    WHERE list_has_all(base, antecedents) AND NOT list_has_all(base, consequents)
    QUALIFY position <= 5"""

ORDER_BASKETS = """
    SELECT order_id, list_sort(list(DISTINCT product_id)) AS basket,
           count(DISTINCT product_id)::INT AS item_count, count(*) AS line_count
    FROM order_products GROUP BY order_id"""

PRODUCT_LINES = """
    SELECT DISTINCT 0 AS target, order_id AS id, product_id AS item FROM order_products"""

PRODUCT_ITEMSETS = (
    f"SELECT * EXCLUDE (target, n) FROM ({build_itemsets_query(PRODUCT_LINES)})"
)

PRODUCT_RULES = f"""
    SELECT antecedents, consequents, support, confidence, lift, rule_rank
    FROM ({rules(PRODUCT_LINES)})"""

ORDER_SUGGESTIONS = build_suggestions_query(ORDER_BASKETS, "order_id", PRODUCT_RULES)
