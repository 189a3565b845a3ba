"""Tests for entropy balancing: per-source targets, optimal sampling rates and rounding."""

import random

import numpy as np
import pytest

from larder.llm.mixing import MixConfig, cyclic_weights, mix_documents, plan_mix
from larder.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, tokenize_ascii, documents, rows_equal

_rng = random.Random(0)
# Skewed sources: one holds most of the rows, and another has far too few for its weight.
SOURCES = (
    ["web"] * 600 + ["books"] * 150 + ["Zines"] * 100 + ["tiny"] * 2 + [None] * 120
)
ROWS = [
    (n, "w " * int(_rng.lognormvariate(4, 1)), source)
    for n, source in enumerate(SOURCES)
]
ROWS += EDGE_CASE_ROWS


def reference_water_filling(sizes, weights):
    targets, uncapped, budget = {}, set(sizes), sum(sizes.values())
    while True:
        level = budget / sum(weights[source] for source in uncapped)
        capped = {
            source for source in uncapped if level * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped, budget = uncapped - capped, budget - sum(
            3 * sizes[source] for source in capped
        )


@pytest.fixture(scope="module")
def plan(spark):
    docs_df = documents(spark, ROWS)
    return plan_mix(docs_df, cyclic_weights(docs_df, (1, 2, 3))).collect()


def test_targets_follow_weights_capped_at_three_times_source_size(plan):
    doc_sizes = [
        (doc_id, len(tokenize_ascii(text)), source) for doc_id, text, source in ROWS
    ]
    assert rows_equal([(row.doc_id, row.size, row.source) for row in plan], doc_sizes)
    weights = {"Zines": 1, "books": 2, "tiny": 3, "web": 1, "Ünï": 2, None: 3}
    sizes = {
        name: sum(size for _, size, source in doc_sizes if source == name)
        for name in weights
    }
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_water_filling(sizes, weights)
    )


def test_rates_are_exponentially_tilted_and_sampled_size_approximates_target(plan):
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        sizes, rates, sampled_sizes = np.array(
            [(row.size, row.rate, row.taken) for row in source_rows]
        ).T
        assert sizes @ rates == pytest.approx(source_rows[0].target, rel=1e-5)
        is_unclipped = (rates > 1e-100) & (rates < 3)
        tilts = np.log(rates[is_unclipped]) / sizes[is_unclipped]
        assert np.allclose(tilts, tilts[:1])
        assert (abs(sampled_sizes - sizes * rates) <= sizes).all() and (
            sampled_sizes <= 3 * sizes
        ).all()
        assert (
            abs(sampled_sizes.sum() - source_rows[0].target)
            <= sizes[is_unclipped].max(initial=0) / 2 + 1e-6
        )


def test_rates_match_bisection_reference(plan):
    for source in ("web", "books", "Zines", None):
        source_rows = [row for row in plan if row.source == source and row.size]
        sizes = np.array([row.size for row in source_rows])
        low = -10.0
        high = 10.0
        for _ in range(80):
            tilt = (low + high) / 2
            rates = np.exp(np.minimum(tilt * sizes, np.log(3)))
            low, high = (
                (tilt, high) if sizes @ rates < source_rows[0].target else (low, tilt)
            )
        assert [row.rate for row in source_rows] == pytest.approx(rates, abs=1e-4)


def test_mixed_rows_match_plan_regardless_of_order_and_partitioning(
    spark, plan, no_broadcast
):
    docs_df = documents(spark, ROWS[::-1]).repartition(5)
    mixed_df = mix_documents(docs_df, cyclic_weights(docs_df, (1, 2, 3)))
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id,) for row in plan for _ in range(row.copies)]
    assert rows_equal(mixed_df.select("doc_id").collect(), expected)


def test_zero_length_tilt_gives_uniform_rate_and_unweighted_sources_are_excluded(spark):
    weights = [("web", 1.0), ("books", 0.0), ("absent", 5.0), ("Zines", None)]
    weights_df = create_small_df(spark, weights, "source string, weight double")
    plan = plan_mix(
        documents(spark, ROWS), weights_df, MixConfig(share=0.25, length_tilt=0)
    ).toPandas()
    eligible = plan[plan.rate > 0]
    assert set(eligible.source) == {"web"}
    assert np.allclose(
        eligible.rate, 0.25 * plan["size"].sum() / eligible["size"].sum()
    )
