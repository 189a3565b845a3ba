"""Jobs that run each operator on a full table in a corpus directory with default parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.sql import named_columns
from larder.llm import (
    bin_packing,
    centroids,
    decontamination,
    jaccard,
    licenses,
    lines,
    mixing,
    neighbours,
    packing,
    periodicity,
    sharding,
    toxicity,
    urls,
)
from larder.llm.documents import join_document_results
from larder.llm.license_templates import BASE_NAMES
from larder.llm.words import NON_ALPHANUMERIC, word_count
from larder.sources.results import ResultStore

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)
# Selects the 20% of documents held out for evaluating the toxicity model.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, such as `documents` or `labels`, from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix, cycling through source weights of 1, 2 and 3."""
    docs = load_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return lines.dedup_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item."""
    docs = load_table(spark, data_dir, "documents")
    items = load_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, items)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and locate the three most common license names."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    is_base = f"template < {len(BASE_NAMES)}"
    doc_licenses = (
        licenses.find_license_spans(docs)
        .groupBy("doc")
        .agg(
            *named_columns(
                n_base=f"count_if({is_base})",
                first_word=f"min(first_word) FILTER (WHERE {is_base})",
                last_word=f"max(first_word) FILTER (WHERE {is_base})",
                base_labels=f"collect_set(label) FILTER (WHERE {is_base})",
                labels=f"collect_set(label) FILTER (WHERE {is_base} OR NOT nested)",
                score="max(score)",
            )
        )
    )
    labelled_docs = join_document_results(docs, doc_licenses, "left")
    return labelled_docs.withColumn(
        "n_words", word_count("text", NON_ALPHANUMERIC)
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', sort_array(base_labels)) AS base_labels",
        "concat_ws(',', sort_array(labels)) AS labels",
        "coalesce(score, 0D) AS score",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20
) -> DataFrame:
    """Find the top 20 neighbours by inner product for each `vec_id` divisible by `every`."""
    vectors = load_table(spark, data_dir, "embeddings")
    queries = vectors.where(f"vec_id % {int(every)} = 0")
    return neighbours.search(neighbours.build_index(vectors), queries)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard.near_duplicate_components(load_table(spark, data_dir, "documents"))


def url_filter(
    spark: SparkSession,
    data_dir: str,
    labels_path: str | None = None,
    rules_path: str | None = None,
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model on lexical features.

    `labels_path` is a Parquet training table with `url` and `blocked`; the default is weak labels.
    `rules_path` is a Parquet table with `verdict`, `host` and `path`; the default is URL_RULES.
    """
    pages = load_table(spark, data_dir, "pages")
    labelled_urls = (
        spark.read.parquet(labels_path)
        if labels_path
        else urls.derive_weak_labels(pages)
    )
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else urls.build_rule_table(spark, URL_RULES)
    )
    return urls.filter_urls(pages, urls.fit_url_model(labelled_urls), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(f"NOT {HOLDOUT_CONDITION}"))
    return toxicity.score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "log_ratio",
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, and its shard after scaling to nine.

    Null text is treated as empty when computing the size and checksum.
    """
    doc_stats = load_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    scaled_out = sharding.place(doc_stats, sharding.Topology.uniform(SHARDS + 1))
    sharded = sharding.shard_documents(
        scaled_out.withColumnRenamed("shard", "grown_shard"),
        sharding.Topology.uniform(SHARDS),
    )
    return sharded.selectExpr(
        *doc_stats.columns,
        "'key' AS law",
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack",
    )


def token_packing(
    spark: SparkSession,
    data_dir: str,
    results_dir: str | None = None,
    vocabulary_path: str | None = None,
    length: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents as packed sequences of token ids, and return the stored sequences.

    The vocabulary defaults to a byte-level BPE file in TOKENIZER_DIR.
    """
    vocabulary_path = vocabulary_path or _resolve_tokenizer_path(VOCABULARY_FILE)
    packed = packing.pack_tokens(
        load_table(spark, data_dir, "documents"), vocabulary_path, length
    )
    return ResultStore(spark, results_dir).write("packed_tokens", packed)


def periodic_run_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periodic word runs in each document and collapse each run to its first period."""
    return periodicity.collapse_runs(load_table(spark, data_dir, "documents"))


def vector_bin_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Plan 4,096-token sequences, returning the position and checksum of each document piece.

    Token ids are dropped before packing, so only metadata is shuffled.
    """
    docs = load_table(spark, data_dir, "documents")
    pieces = bin_packing.split_documents(
        docs, tokenizer_path or _resolve_tokenizer_path(TOKENIZER_FILE)
    )
    piece_metadata = pieces.selectExpr(
        "* EXCEPT (ids, loss_mask)", "crc32(ids) AS ids_crc32"
    )
    sequences = bin_packing.pack_pieces(piece_metadata, ["doc_id", "start"])
    return sequences.selectExpr("sequence_id", "inline(segments)").selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.tokens AS length",
        "piece.ids_crc32",
        "piece.example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "piece.loss_tokens",
    )


def conversation_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    tokens: int = 4096,
    segments: int = 16,
    loss_tokens: int = 3328,
) -> DataFrame:
    """Pack all conversations into token id sequences, with loss only on assistant turns.

    The `loss_tokens` limit balances the weight of each sequence in a batch. Keep it slightly
    above the assistant's share of the tokens; lower values increase padding.
    """
    limits = bin_packing.SequenceLimits(tokens, segments, loss_tokens)
    pieces = bin_packing.split_conversations(
        load_table(spark, data_dir, "conversations"),
        tokenizer_path or _resolve_tokenizer_path(TOKENIZER_FILE),
        limits,
    )
    sequences = bin_packing.pack_pieces(pieces, ["conv_id", "start"], limits)
    return bin_packing.build_training_rows(sequences, "conv_id", limits)


def centroid_clustering(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 64,
    clusters: int = 16,
    rounds: int = 3,
) -> DataFrame:
    """Cluster embeddings, returning each one's distance, cluster and total inertia, and centroid hash."""
    vectors = load_table(spark, data_dir, "embeddings")
    clustering = centroids.cluster_vectors(vectors, dimensions, clusters, rounds)
    cluster_stats = clustering.centroids.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "IF(every(inertia IS NOT NULL) OVER (), try_sum(inertia) OVER (), NULL) AS inertia",
        "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256",
    )
    return clustering.members.join(F.broadcast(cluster_stats), "cluster").select(
        "vec_id", "cluster", "distance", *cluster_stats.columns[1:], "measured"
    )


def _resolve_tokenizer_path(file_name: str) -> str:
    """Return the URI of a tokenizer file in the directory set by TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {file_name}, or name its folder in TOKENIZER_DIR."
        )
    return f"file://{Path(os.environ['TOKENIZER_DIR'], file_name).resolve()}"
