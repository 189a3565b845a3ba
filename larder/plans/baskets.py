"""Market basket analysis of recipe ingredients and grocery orders."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from larder.functions.lists import normalize_string_set
from larder.functions.sql import assign
from larder.operators import baskets, itemsets, labels, rules, statistics
from larder.plans.recipes import load_scored_recipes
from larder.runtime import materialise, stage, stage_bucketed, ensure_parallelism
from larder.sources.results import ResultStore
from larder.sources.tables import TableLocations, read_table

TOP_RULES = 10
RULE_BINS = 20
# Minimum number of recipes for an itemset to count as frequent within a tag or contributor.
FEWEST_RECIPES = 3
EXAMPLE_INGREDIENTS = ("chicken", "rice", "broccoli")

_SIDES = ("antecedents", "consequents")
_STRENGTH = ("support", "confidence", "lift")


def recipe_baskets(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Parse each recipe's ingredient text into a normalised, sorted set of ingredients."""
    return baskets.build_ingredient_baskets(read_table(spark, data, "raw_recipes"))


def recipe_basket_encoding(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Encode the ingredient baskets as a sparse one-hot matrix and save the vocabulary."""
    lines = _load_ingredient_lines(spark, data)
    results = ResultStore(spark, results_dir)
    vocabulary = results.write("ingredient_vocabulary", baskets.build_vocabulary(lines))
    return baskets.encode(lines, vocabulary).selectExpr(
        "basket_id AS recipe_id",
        "item_indexes",
        f"int({vocabulary.count()}) AS vocabulary_size",
    )


def ingredient_itemsets(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Mine frequent itemsets of up to three ingredients."""
    return itemsets.with_support(
        itemsets.frequent_itemsets(_load_ingredient_lines(spark, data))
    )


def ingredient_rules(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Mine ingredient association rules, save them with histograms and report the top rules."""
    rules_df = _mine_ingredient_rules(spark, data)
    results = ResultStore(spark, results_dir)
    _write_rules(rules_df, "ingredient_rules", results)
    results.write("charts/rule_histograms", _compute_rule_histograms(rules_df))
    top_rules = [
        row.asDict() for row in _select_top_rules(rules_df, TOP_RULES).collect()
    ]
    results.report("ingredient_rules", rule_count=rules_df.count(), top=top_rules)
    return rules_df


def ingredient_rule_summary(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Return a one-row summary of the ingredient rules, including the top-ranked rule."""
    return rules.summarise_rules(_mine_ingredient_rules(spark, data))


def top_ingredient_rules(
    spark: SparkSession, data: TableLocations, count: int = TOP_RULES
) -> DataFrame:
    """Return the top `count` ingredient rules by lift, formatted as text."""
    return _select_top_rules(_mine_ingredient_rules(spark, data), count)


def ingredient_rule_histograms(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Compute histograms of ingredient rule support and confidence with 20 equal-width bins."""
    return _compute_rule_histograms(_mine_ingredient_rules(spark, data))


def ingredient_rules_by_quality(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Mine ingredient rules separately for high-quality affordable recipes and all others."""
    labelled_df = labels.add_quality_label(
        load_scored_recipes(spark, data, f"{baskets.INGREDIENT_SET} AS basket")
    )
    lines = baskets.explode_ingredients(labelled_df, "target")
    rules_df = rules.association_rules(
        itemsets.frequent_itemsets(lines, "target"), ["target"]
    )
    return rules_df.select("target", *_SIDES, "basket_count", *_STRENGTH)


def ingredient_rules_by_tag(
    spark: SparkSession, data: TableLocations, min_recipes: int = FEWEST_RECIPES
) -> DataFrame:
    """Mine ingredient rules separately for each recipe tag, such as a course or a diet."""
    lines = _load_segmented_lines(spark, data, f"explode({baskets.TAG_SET})", "tag")
    itemsets_df = itemsets.frequent_itemsets(lines, "tag", min_baskets=min_recipes)
    rules_df = rules.association_rules(itemsets_df, ["tag"])
    return rules_df.select("tag", *_SIDES, "basket_count", *_STRENGTH)


def contributor_itemsets(
    spark: SparkSession, data: TableLocations, min_recipes: int = FEWEST_RECIPES
) -> DataFrame:
    """Mine frequent itemsets of up to three ingredients for each contributor."""
    lines = _load_segmented_lines(spark, data, "contributor_id", "contributor_id")
    itemsets_df = itemsets.frequent_itemsets(
        lines, "contributor_id", min_baskets=min_recipes
    )
    return itemsets.with_support(itemsets_df, "contributor_id")


def ingredient_suggestions(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Suggest additions to each request's base ingredients using the top five matching rules."""
    request_items_df = read_table(spark, data, "plan_requests").selectExpr(
        "request_id AS basket_id",
        f"explode({normalize_string_set('base_ingredients')}) AS item",
    )
    suggestions_df = rules.suggest(
        request_items_df, _mine_ingredient_rules(spark, data)
    )
    return suggestions_df.withColumnRenamed("basket_id", "request_id")


def stored_rule_suggestions(
    spark: SparkSession,
    data: TableLocations,
    results_dir: str | None = None,
    ingredients: Sequence[str | None] = EXAMPLE_INGREDIENTS,
    top_n: int = rules.SUGGESTIONS,
) -> DataFrame:
    """Suggest additions to a list of ingredients using the saved rules.

    Recipes are read only if the results directory has no saved `ingredient_rules` output.
    """
    results = ResultStore(spark, results_dir)
    if not results.has("ingredient_rules"):
        rules_df = ingredient_rules(spark, data, results.folder)
        if rules_df.isEmpty():
            results.write_csv("ingredient_rules", rules_df)
    return rules.suggest_for_list(results.read("ingredient_rules"), ingredients, top_n)


def order_baskets(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Aggregate grocery order lines into one sorted set of products per order."""
    return baskets.build_product_baskets(read_table(spark, data, "order_products"))


def product_itemsets(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Mine frequent itemsets of up to three products."""
    return itemsets.with_support(
        itemsets.frequent_itemsets(_product_lines(spark, data))
    )


def approx_product_itemsets(
    spark: SparkSession,
    data: TableLocations,
    min_support: float = 0.02,
    orders: int = itemsets.ESTIMATE_BASKETS,
) -> DataFrame:
    """Mine frequent product itemsets from a sample sized to estimate support within 0.005."""
    sample_df = itemsets.sample_baskets(
        read_table(spark, data, "order_products"), "order_id", orders
    )
    lines = materialise(baskets.select_product_items(sample_df))
    itemsets_df = itemsets.frequent_itemsets(
        lines, min_support=Fraction(str(min_support))
    )
    return itemsets.with_support(itemsets_df).selectExpr(
        "itemset", "item_count", "support AS support_estimate"
    )


def product_rules(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Mine product association rules and save them along with the frequent itemsets."""
    results = ResultStore(spark, results_dir)
    itemsets_df = itemsets.frequent_itemsets(_product_lines(spark, data))
    results.write("product_itemsets", itemsets.with_support(itemsets_df))
    rules_df = _mine_ranked_rules(itemsets_df).select(*_SIDES, *_STRENGTH, "rule_rank")
    _write_rules(rules_df, "product_rules", results)
    return rules_df


def order_suggestions(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Suggest additional products for each grocery order using the top five matching rules.

    The source is scanned once. Order lines are deduplicated and staged bucketed by order, so the
    counting, mining and suggestion steps can each group by basket without a shuffle.
    """
    lines = stage_bucketed(_product_lines(spark, data).distinct(), "basket_id")
    suggestions_df = rules.suggest(
        lines, _mine_ranked_rules(itemsets.frequent_itemsets(lines))
    )
    return suggestions_df.withColumnRenamed("basket_id", "order_id")


def _load_ingredient_lines(spark: SparkSession, data: TableLocations) -> DataFrame:
    raw_recipes = ensure_parallelism(read_table(spark, data, "raw_recipes"), "id")
    return baskets.explode_ingredients(
        materialise(baskets.build_ingredient_baskets(raw_recipes))
    )


def _load_segmented_lines(
    spark: SparkSession, data: TableLocations, segments: str, name: str
) -> DataFrame:
    raw_recipes = ensure_parallelism(read_table(spark, data, "raw_recipes"), "id")
    parsed_df = assign(raw_recipes, recipe_id="id", basket=baskets.INGREDIENT_SET)
    staged_df = stage(
        parsed_df.selectExpr("recipe_id", "basket", f"{segments} AS {name}")
    )
    return baskets.explode_ingredients(staged_df, name)


def _product_lines(spark: SparkSession, data: TableLocations) -> DataFrame:
    return baskets.select_product_items(read_table(spark, data, "order_products"))


def _mine_ranked_rules(itemsets_df: DataFrame) -> DataFrame:
    return materialise(rules.rank_rules(rules.association_rules(itemsets_df)))


def _mine_ingredient_rules(spark: SparkSession, data: TableLocations) -> DataFrame:
    rules_df = _mine_ranked_rules(
        itemsets.frequent_itemsets(_load_ingredient_lines(spark, data))
    )
    columns = [*_SIDES, *_STRENGTH, "leverage", "conviction", "rule_rank"]
    return assign(rules_df.select(*columns), rule_text=rules.RULE_TEXT)


def _write_rules(rules_df: DataFrame, name: str, results: ResultStore) -> None:
    """Write rules as CSV in rank order. Write an empty result only to overwrite existing output."""
    if results.has(name) or not rules_df.isEmpty():
        results.write_csv(name, rules_df.orderBy("rule_rank"))


def _select_top_rules(rules_df: DataFrame, count: int) -> DataFrame:
    return (
        rules_df.select("rule_rank", "rule_text", *_STRENGTH)
        .orderBy("rule_rank")
        .limit(count)
    )


def _compute_rule_histograms(rules_df: DataFrame) -> DataFrame:
    histograms_df = statistics.histograms(
        rules_df, ["support", "confidence"], RULE_BINS
    )
    return histograms_df.withColumnsRenamed(
        {"feature": "measure", "row_count": "rule_count"}
    )
