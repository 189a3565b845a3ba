"""Transform raw recipes into the scored recipe table.

`parse_recipes` applies the row-level transformations. `NutritionScale` holds the few table-level
statistics. `score_recipes` combines the two, for both batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from larder.functions import nutrition, scores
from larder.functions.lists import count_entries
from larder.functions.prices import serving_price
from larder.functions.sql import assign, clip, named_columns, number
from larder.operators.quantiles import compute_column_quantiles
from larder.operators.reviews import aggregate_reviews, add_ratings
from larder.runtime import stage, ensure_parallelism

NUTRIENTS = ("calories", "protein", "carbohydrates", "fat", "sugar", "sodium")
SCORING_INPUTS = ("recipe_id", "prep_time", "price_per_serving", *NUTRIENTS)
DESCRIPTIVE_COLUMNS = (
    "recipe_name",
    "ingredient_count",
    "step_count",
    "complexity_score",
    "difficulty_encoded",
)

# The columns of the recipe table, in their published order.
DATASET_COLUMNS = (
    "recipe_id",
    "recipe_name",
    "prep_time",
    "ingredient_count",
    "step_count",
    *NUTRIENTS,
    "nutrition_score",
    "price_per_serving",
    "affordability_score",
    "cost_efficiency",
    "time_efficiency",
    "popularity_score",
    "complexity_score",
    "difficulty_encoded",
    "avg_rating",
    "review_count",
)

# Maxima to score against when the observed maximum is not positive.
FALLBACK_MAXIMA = {"protein": 50.0, "fat": 65.0, "sugar": 50.0, "sodium": 2300.0}

# Maxima for the fixed scale, which is unaffected by outliers.
FIXED_MAXIMA = {"protein": 40.0, "fat": 35.0, "sugar": 30.0, "sodium": 2000.0}

# Typical recipe values, used when a column is missing from the input schema.
COLUMN_DEFAULTS = {
    "calories": 450.0,
    "protein": 15.0,
    "fat": 15.0,
    "sugar": 10.0,
    "sodium": 800.0,
    "prep_time": 30.0,
    "price_per_serving": 10.0,
    "avg_rating": 4.0,
    "review_count": 10,
}


@dataclass(frozen=True)
class NutritionScale:
    """Nutrient medians for imputing missing values and maxima for normalising scores."""

    medians: dict[str, float]
    maxima: dict[str, float]

    @classmethod
    def fit(cls, parsed: DataFrame) -> NutritionScale:
        # Median imputation cannot raise a maximum, so both are computed in the same passes.
        quantiles = compute_column_quantiles(parsed, NUTRIENTS, [50, 100])
        medians = {name: median or 0.0 for name, (median, _) in quantiles.items()}
        observed_maxima = {
            name: maximum or 0.0 for name, (_, maximum) in quantiles.items()
        }
        maxima = {
            name: observed_maxima[name] if observed_maxima[name] > 0 else fallback
            for name, fallback in FALLBACK_MAXIMA.items()
        }
        return cls(medians, maxima)

    def fill(self, parsed: DataFrame) -> DataFrame:
        """Impute missing nutrients with medians and count them per recipe in `imputed_count`."""
        return assign(
            parsed,
            imputed_count=" + ".join(f"int(isnull({name}))" for name in NUTRIENTS),
            **{
                name: f"coalesce({name}, {number(self.medians[name])})"
                for name in NUTRIENTS
            },
        )

    def score(self, imputed: DataFrame) -> DataFrame:
        """Add the five score components and their sum, `nutrition_score`."""
        points = nutrition.points(self.maxima)
        return assign(assign(imputed, **points), nutrition_score=" + ".join(points))

    def exceeded(self) -> str:
        """Return a SQL predicate for recipes above any maximum, a sign that the scale is stale."""
        return " OR ".join(
            f"{name} > {number(maximum)}" for name, maximum in self.maxima.items()
        )


def parse_nutrition(raw_recipes: DataFrame) -> DataFrame:
    """Rename raw columns to the table schema and add nutrition fields and a `malformed` flag."""
    tokenised = assign(
        raw_recipes.withColumnsRenamed({"id": "recipe_id", "name": "recipe_name"}),
        prep_time="double(minutes)",
        pieces=nutrition.nutrition_pieces("nutrition"),
    )
    fields = {
        name: nutrition.get_nutrition_value("pieces", name)
        for name in nutrition.NUTRITION_FIELDS
    }
    parsed = assign(
        tokenised, **fields, fat=fields["total_fat"], malformed="isnull(pieces)"
    )
    return parsed.drop("pieces")


def parse_recipes(raw_recipes: DataFrame) -> DataFrame:
    """Apply `parse_nutrition` and add ingredient and step counts, price, complexity and difficulty.

    A malformed list counts as one entry. Select only the required columns before materialising the
    result so that Spark can prune unused text columns.
    """
    with_counts = assign(
        parse_nutrition(raw_recipes),
        listed_ingredients=count_entries("ingredients"),
        step_count=f"coalesce({count_entries('steps')}, 1L)",
    )
    ingredient_count = "coalesce(listed_ingredients, 1L)"
    complexity = scores.complexity(ingredient_count, "step_count")
    return assign(
        with_counts,
        ingredient_count=ingredient_count,
        from_ingredients="isnotnull(listed_ingredients)",
        price_per_serving=serving_price("recipe_id", "listed_ingredients"),
        complexity_score=complexity,
        difficulty_encoded=scores.difficulty("prep_time", complexity),
    ).drop("listed_ingredients")


def score_recipes(parsed: DataFrame, scale: NutritionScale) -> DataFrame:
    """Impute missing nutrients and add the nutrition, affordability, cost and time scores."""
    return assign(
        scale.score(scale.fill(parsed)),
        affordability_score=scores.affordability("price_per_serving"),
        cost_efficiency=scores.cost_efficiency("nutrition_score", "price_per_serving"),
        time_efficiency=scores.time_efficiency("nutrition_score", "prep_time"),
    )


def build_scored_table(raw_recipes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Score raw recipes against a scale fitted to them, also selecting `extra_exprs`.

    Text columns are parsed once and the values staged, so the result is cheap to read repeatedly.
    """
    parsed = parse_recipes(ensure_parallelism(raw_recipes, "id"))
    staged = stage(parsed.selectExpr(*SCORING_INPUTS, *extra_exprs))
    return score_recipes(staged, NutritionScale.fit(staged))


def build_reviewed_table(raw_recipes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build and stage the recipe and review columns that do not depend on a nutrition scale."""
    reviewed = join_reviews(
        parse_recipes(ensure_parallelism(raw_recipes, "id")), reviews
    )
    rating_columns = ("avg_rating", "review_count", "popularity_score")
    return stage(
        reviewed.select(*SCORING_INPUTS, *DESCRIPTIVE_COLUMNS, *rating_columns)
    )


def build_dataset(
    reviewed: DataFrame, scale: NutritionScale | None = None
) -> DataFrame:
    """Score `build_reviewed_table` output and select DATASET_COLUMNS, fitting `scale` if omitted."""
    return score_recipes(reviewed, scale or NutritionScale.fit(reviewed)).select(
        *DATASET_COLUMNS
    )


def join_reviews(recipes: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each recipe's rating, review count and popularity."""
    return add_popularity(recipes.join(aggregate_reviews(reviews), "recipe_id", "left"))


def add_popularity(totals: DataFrame) -> DataFrame:
    """Add rating, review count and popularity to rows with the `aggregate_reviews` columns."""
    popularity = scores.popularity("avg_rating", "review_count")
    return assign(add_ratings(totals), popularity_score=popularity)


def compute_health_labels(recipes: DataFrame) -> DataFrame:
    """Compute each recipe's health score, thresholded `healthy` label and nutrition per price."""
    health = scores.health("nutrition_score", "affordability_score")
    return recipes.select(
        "recipe_id",
        *named_columns(
            health_score=health,
            healthy=f"int({health} > {scores.HEALTH_SCORE_THRESHOLD})",
            nutrition_per_price=scores.nutrition_per_price(
                "nutrition_score", "price_per_serving"
            ),
        ),
    )


def compute_fixed_scale_scores(recipes: DataFrame) -> DataFrame:
    """Compute fixed-scale scores, comparable across tables. Only the points total is clipped."""
    total_points = " + ".join(nutrition.raw_nutrition_points(FIXED_MAXIMA).values())
    return assign(recipes, nutrition_score=clip(total_points, 0, 100)).select(
        "recipe_id",
        "nutrition_score",
        *named_columns(
            affordability_score=scores.affordability(
                "price_per_serving", halfway_price=5
            ),
            time_efficiency=scores.time_efficiency("nutrition_score", "prep_time"),
            popularity_score=scores.raw_popularity("avg_rating", "review_count"),
            complexity_score=scores.complexity(
                "ingredient_count", "step_count", scale=25
            ),
        ),
    )


def add_default_columns(df: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Add missing scoring columns and return the DataFrame along with the defaults applied."""
    applied_defaults = {
        name: value for name, value in COLUMN_DEFAULTS.items() if name not in df.columns
    }
    literals = {
        name: f"{value}L" if isinstance(value, int) else number(value)
        for name, value in applied_defaults.items()
    }
    return assign(df, **literals), applied_defaults
