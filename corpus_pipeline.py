"""Build sharded training data from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the session, the previous stage's output and the corpus directory. All stages
preserve input columns and return empty output for empty input. Texts are never truncated, and
duplicate rows and rows with a null ID are processed like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import decontamination, jaccard, mixing, sharding, toxicity
from larder.llm.jobs import HOLDOUT_CONDITION, SHARDS, SOURCE_WEIGHTS, load_table
from larder.runtime import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on `labels`. Texts with no words are kept."""
    labels = load_table(spark, sf_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest ID. Texts with no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from `benchmark`. Texts with no words are kept."""
    return decontamination.decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times to match source weights. Drop texts with no words."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot`. Each copy of a document gets its own slot.

    Input columns with conflicting names are preserved as `input_<name>`.
    """
    return sharding.shard_documents(docs, sharding.Topology.uniform(SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging each output as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
