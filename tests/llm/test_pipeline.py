"""Tests for the corpus pipeline stages on synthetic data. The toxic term is a placeholder."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from larder.cli import discover_jobs
from larder.runtime import run_concurrently, create_small_df, stage
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_sentence

BENCHMARK_ITEM = generate_sentence(7000, 30)
CLEAN = [
    (n, generate_sentence(n, 120), "web" if n % 3 else "books") for n in range(200)
]
TOXIC = [
    (n, f"{generate_sentence(n, 60)} grumbly {generate_sentence(-n, 9)} grumbly")
    for n in range(300, 350)
]
DUPLICATES = [
    (400, CLEAN[1][1]),
    (401, f"{CLEAN[1][1]} more"),
    (402, CLEAN[2][1].replace(" ", "\n")),
]
CONTAMINATED = [(500, f"{generate_sentence(500, 80)} {BENCHMARK_ITEM}")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Return a data directory with labels, a benchmark and otherwise empty source tables."""
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, 0) for n in range(150)] + [(n, 1) for n in range(300, 340)]
    tables = {
        "labels": create_small_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
        "documents": documents(spark, []),
        "pages": create_small_df(spark, [], "page_id bigint, url string"),
        "conversations": create_small_df(
            spark, [], "conv_id long, turn int, role string, text string"
        ),
        "embeddings": create_small_df(
            spark, [], "vec_id bigint, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = documents(
        spark, CLEAN + TOXIC + DUPLICATES + CONTAMINATED + EDGE_CASE_ROWS
    )
    docs_df = docs_df.selectExpr("*", "'EU' AS region")
    columns = docs_df.columns
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, folder))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    original, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts

    assert set(original - non_toxic) == set(range(300, 350))
    assert non_toxic - deduplicated == Counter([400, 401, 402, 9006])
    assert deduplicated - decontaminated == Counter([500])
    assert (
        set(mixed) < set(decontaminated)
        and max(mixed[n] for n in (*range(200), 9006)) == 3
    )
    assert sharded == mixed
    assert docs_df.select("input_region").distinct().collect() == [("EU",)]
    assert docs_df.select("shard", "slot").distinct().count() == mixed.total()


def test_pipeline_and_all_jobs_return_no_rows_for_empty_input(spark, folder):
    jobs = [corpus_pipeline.run, *discover_jobs(["larder.llm.jobs"]).values()]
    outputs = run_concurrently(spark, [partial(job, spark, folder) for job in jobs])
    assert [output.collect() for output in outputs] == [[]] * 15
