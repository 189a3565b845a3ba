"""Incrementally merge batches of recipes, reviews and profile saves into their target tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import named_columns
from larder.operators import profiles, recipes, reviews
from larder.runtime import materialise
from larder.sources.changes import UpsertTable
from larder.sources.results import ResultStore
from larder.sources.tables import TableLocations, read_table, read_tables


class RecipeStore:
    """Maintain the recipe dataset incrementally, without rereading earlier source data.

    Each row stores the scores, the parsed recipe before imputation, and the review aggregates.
    This allows medians and maxima to be recomputed, and retains reviews that arrive before their
    recipe. All state is in one table that is replaced atomically, so an interrupted job leaves
    either the old state or the new one.
    """

    def __init__(self, results: ResultStore, name: str = "recipe_store"):
        self._results = results
        self._name = name

    def apply(
        self, batch_id: str, raw_recipes: DataFrame, review_log: DataFrame
    ) -> bool:
        """Upsert a batch by recipe ID. Return True if it was applied, or False if already processed."""
        if self._results.has(self._name, batch_id):
            return False
        fields = ", ".join([*recipes.SCORING_INPUTS, *recipes.DESCRIPTIVE_COLUMNS])
        new_recipes = recipes.parse_recipes(raw_recipes).selectExpr(
            "recipe_id", f"struct({fields}) AS new"
        )
        combined = new_recipes.unionByName(
            reviews.aggregate_reviews(review_log), allowMissingColumns=True
        )
        recipe_expr = "first(new, true)"
        if self._results.has(self._name):
            previous_state = self._results.read(self._name).drop("scored")
            combined = combined.unionByName(previous_state, allowMissingColumns=True)
            recipe_expr = f"coalesce({recipe_expr}, first(parsed, true))"
        totals = {column: f"sum({column})" for column in reviews.TOTAL_COLUMNS}
        merged = materialise(
            combined.groupBy("recipe_id").agg(
                *named_columns(parsed=recipe_expr, **totals)
            )
        )

        flattened = merged.selectExpr("recipe_id AS key", "parsed", "parsed.*", *totals)
        scale = recipes.NutritionScale.fit(flattened)
        scored = recipes.score_recipes(recipes.add_popularity(flattened), scale)
        scored_expr = (
            f"IF(parsed IS NULL, NULL, struct({', '.join(recipes.DATASET_COLUMNS)}))"
        )
        state = scored.selectExpr(
            "key AS recipe_id", "parsed", *totals, f"{scored_expr} AS scored"
        )
        self._results.write(self._name, state, batch_id)
        return True

    def read(self, as_of_batch: str | None = None) -> DataFrame:
        """Return the latest recipe dataset, or its snapshot right after `as_of_batch` was applied."""
        return (
            self._results.read(self._name, as_of_batch)
            .where("scored IS NOT NULL")
            .select("scored.*")
        )


class ProfileStore:
    """Store the latest profile for each user. Late-arriving saves never overwrite newer ones."""

    def __init__(self, results: ResultStore, name: str = "user_profiles"):
        self._table = UpsertTable(results, name, ["user_id"], profiles.SAVE_ORDER)

    def apply(self, batch_id: int, saves: DataFrame) -> None:
        """Upsert a batch of profile saves. This is idempotent and independent of batch order."""
        self._table.upsert(profiles.get_latest_profiles(saves), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().select(*profiles.PROFILE_COLUMNS)


def recipe_dataset_refresh(
    spark: SparkSession,
    data: TableLocations,
    results_dir: str | None = None,
    cut_off: str = "2024-07-01",
) -> DataFrame:
    """Snapshot the recipe dataset at `cut_off`, merge later data, and return old and new scores."""
    raw_recipes, review_log = read_tables(
        spark, data, "raw_recipes", "raw_interactions"
    )
    day = date.fromisoformat(cut_off)
    recipe_filter = f"submitted < DATE '{day}'"
    review_filter = f"received_at < TIMESTAMP_NTZ '{day}'"
    store = RecipeStore(ResultStore(spark, results_dir), f"recipe_store_{day}")

    store.apply(
        "before", raw_recipes.where(recipe_filter), review_log.where(review_filter)
    )
    store.apply(
        "since",
        raw_recipes.where(f"NOT {recipe_filter}"),
        review_log.where(f"NOT {review_filter}"),
    )

    metric_cols = ["nutrition_score", "avg_rating", "review_count"]
    old = store.read("before").select(
        "recipe_id", *named_columns(**{f"old_{c}": c for c in metric_cols})
    )
    return (
        store.read()
        .join(old, "recipe_id", "left")
        .selectExpr(
            "recipe_id",
            "old_review_count IS NULL AS inserted",
            *old.columns[1:],
            *metric_cols,
            "popularity_score",
        )
    )


def user_profile_upsert(
    spark: SparkSession,
    data: TableLocations,
    results_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Upsert profile saves in batches by arrival order, filling missing values with defaults."""
    saves = read_table(spark, data, "user_profiles")
    store = ProfileStore(ResultStore(spark, results_dir))
    [(min_id, max_id)] = (
        saves.selectExpr("min(save_id)", "max(save_id)").fillna(0).collect()
    )
    step = (max_id - min_id) // num_batches + 1
    for start in range(min_id, max_id + 1, step):
        end = min(start + step - 1, max_id)
        store.apply(start, saves.where(f"save_id BETWEEN {start} AND {end}"))
    return store.read()
