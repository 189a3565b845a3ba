"""Shared input preparation, scoring and persistence for the Spark ML classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.ml.training import LabelledDataset, with_prediction
from larder.runtime import materialise, compute_training_task_count
from larder.sources.results import ResultStore

MIN_ROWS_PER_TASK = 1_000
MOST_ROWS_PER_TASK = 1_000_000

COLUMN_PARAMS = {
    "featuresCol": "vector",
    "probabilityCol": "shares",
    "rawPredictionCol": "",
    "predictionCol": "",
}


def with_vector(df: DataFrame, features_expr: str) -> DataFrame:
    """Add a Spark ML `vector` column built from the array expression `features_expr`."""
    return df.withColumn("vector", array_to_vector(F.expr(features_expr)))


def default_task_count(row_count: int) -> int:
    return compute_training_task_count(row_count, MIN_ROWS_PER_TASK, MOST_ROWS_PER_TASK)


def build_training_vectors(
    dataset: LabelledDataset, features_expr: str, num_tasks: int | None = None
) -> DataFrame:
    """Materialise training `fold`, `vector` and `label` in a fixed layout for reproducible fits."""
    num_tasks = num_tasks or default_task_count(dataset.train_count)
    partitioned_df = dataset.train.repartition(
        num_tasks, "recipe_id"
    ).sortWithinPartitions("recipe_id")
    # Declaring both classes saves a pass, and keeps both even if the data contains only one.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = F.expr("double(target)").alias("label", metadata=label_metadata)
    return materialise(
        with_vector(partitioned_df, features_expr).select("fold", "vector", label)
    )


def classify(model: Transformer, df: DataFrame, features_expr: str) -> DataFrame:
    """Add `probability` and `prediction` columns using a model fitted with COLUMN_PARAMS."""
    scored_df = model.transform(with_vector(df, features_expr))
    scored_df = scored_df.withColumn("probability", vector_to_array("shares")[1])
    return with_prediction(scored_df.drop("vector", "shares"))


def save(
    store: ResultStore,
    name: str,
    model: Transformer,
    table: DataFrame | None = None,
    **metadata: object,
) -> None:
    """Save the Spark model and optional table, writing their manifest last to keep them in sync."""
    with store.new_version(f"{name}/fitted") as path:
        PipelineModel([model]).save(path)
        if table is not None:
            table.write.parquet(f"{path}/table")
    store.write_json(name, {"fitted": path.removeprefix(store.folder), **metadata})


def load(store: ResultStore, name: str) -> tuple[Transformer, dict]:
    """Load the Spark model and its metadata, with the table's path under the `table` key."""
    metadata = store.read_json(name)
    path = store.folder + metadata["fitted"]
    return PipelineModel.load(path).stages[0], {**metadata, "table": f"{path}/table"}
