"""Tests for frequent itemsets and association rules on baskets at the threshold boundaries."""

import random
from collections import Counter
from itertools import combinations

import pytest
from larder.plans import baskets as basket_jobs
from larder.runtime import create_small_df, stage_bucketed


def create_basket_lines_df(spark, *segments):
    rows = [
        (segment, 1000 * basket_index + segment, item)
        for segment, baskets in enumerate(segments)
        for basket_index, basket in enumerate(baskets)
        for item in basket
    ]
    return create_small_df(spark, rows, "shop int, basket_id bigint, item bigint")


def brute_force_frequent_itemsets(baskets, max_size, min_count):
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, max_size + 1)
        for itemset in combinations(sorted(basket), size)
    )
    return {
        itemset: count
        for itemset, count in itemset_counts.items()
        if count >= min_count
    }


def collect_itemset_counts(itemsets_df):
    return {tuple(row.itemset): row.basket_count for row in itemsets_df.collect()}


def test_suggestions_scan_order_lines_once(spark, small_data, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    lines_df = basket_jobs._product_lines(spark, small_data)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = lines_df.mapInArrow(count_rows, lines_df.schema)
    monkeypatch.setattr(basket_jobs, "_product_lines", lambda *_: instrumented_df)
    assert basket_jobs.order_suggestions(spark, small_data).count() > 0
    assert rows_read.value == lines_df.count()


def test_bucketed_lines_are_aggregated_without_shuffle(spark, capsys):
    counts_df = (
        stage_bucketed(create_basket_lines_df(spark, [[1, 2], [3]]), "basket_id")
        .groupBy("basket_id")
        .count()
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(counts_df.collect()) == [(0, 2), (1000, 1)]
