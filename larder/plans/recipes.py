"""Jobs that build the recipe dataset or run individual steps of its pipeline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from larder.functions.nutrition import MAX_POINTS, NUTRITION_FIELDS
from larder.operators import recipes
from larder.runtime import materialise, union_all
from larder.sources.results import ResultStore
from larder.sources.tables import TableLocations, read_table, read_tables


def load_scored_recipes(
    spark: SparkSession, data: TableLocations, *extra_exprs: str
) -> DataFrame:
    """Load recipes with their review-independent scores and any `extra_exprs` columns."""
    return recipes.build_scored_table(
        read_table(spark, data, "raw_recipes"), *extra_exprs
    )


def load_dataset(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Build the recipe dataset from the raw recipes and reviews."""
    sources = read_tables(spark, data, "raw_recipes", "raw_interactions")
    return recipes.build_dataset(recipes.build_reviewed_table(*sources))


def recipe_dataset(
    spark: SparkSession, data: TableLocations, results_dir: str | None = None
) -> DataFrame:
    """Build the recipe dataset with all scores and write it as CSV."""
    dataset = load_dataset(spark, data)
    if dataset.isEmpty():
        raise ValueError(f"There are no recipes in {data}.")
    ResultStore(spark, results_dir).write_csv("recipe_dataset", dataset)
    return dataset


def recipe_nutrition_parse(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Parse each nutrition string into seven numeric columns, using zeros if it is malformed."""
    return _load_parsed_recipes(spark, data).select(
        "recipe_id", *NUTRITION_FIELDS, "malformed"
    )


def recipe_nutrition_impute(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Impute missing values in the six nutrient columns with their exact medians."""
    nutrients, scale = _load_nutrients_and_scale(spark, data)
    return scale.fill(nutrients)


def recipe_nutrition_scores(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Compute the 0-100 nutrition score and its five components relative to the dataset maxima."""
    nutrients, scale = _load_nutrients_and_scale(spark, data)
    return scale.score(scale.fill(nutrients)).select(
        "recipe_id", *MAX_POINTS, "nutrition_score"
    )


def recipe_price_estimates(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Estimate a deterministic price per serving from each recipe's ingredient count."""
    return _load_parsed_recipes(spark, data).select(
        "recipe_id", "price_per_serving", "from_ingredients"
    )


def recipe_complexity(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Count each recipe's ingredients and steps, and classify it as easy, medium or hard."""
    return _load_parsed_recipes(spark, data).select(
        "recipe_id",
        "ingredient_count",
        "step_count",
        "complexity_score",
        "difficulty_encoded",
    )


def recipe_health_labels(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Compute a health score from nutrition and affordability, and label it by a fixed threshold."""
    return recipes.compute_health_labels(load_scored_recipes(spark, data))


def recipe_fixed_scale_scores(spark: SparkSession, data: TableLocations) -> DataFrame:
    """Score recipes on fixed scales that are unaffected by outliers in the dataset."""
    return recipes.compute_fixed_scale_scores(load_dataset(spark, data))


def align_batch_schemas(
    batches: Mapping[int, DataFrame], results: ResultStore
) -> DataFrame:
    """Union batches under a common schema and report the defaults used for missing columns."""
    aligned, defaults = [], {}
    for batch_id, batch_df in batches.items():
        filled_df, defaults[f"delivery_{batch_id}"] = recipes.add_default_columns(
            batch_df
        )
        aligned.append(
            filled_df.selectExpr(
                "recipe_id", f"{batch_id} AS delivery", *recipes.COLUMN_DEFAULTS
            )
        )
    results.report("column_defaults", **defaults)
    return union_all(aligned)


def _load_parsed_recipes(spark: SparkSession, data: TableLocations) -> DataFrame:
    return recipes.parse_recipes(read_table(spark, data, "raw_recipes"))


def _load_nutrients_and_scale(
    spark: SparkSession, data: TableLocations
) -> tuple[DataFrame, recipes.NutritionScale]:
    nutrients = materialise(
        _load_parsed_recipes(spark, data).select("recipe_id", *recipes.NUTRIENTS)
    )
    return nutrients, recipes.NutritionScale.fit(nutrients)
