"""Tests for running totals, quantiles and lookup joins against brute force on skewed data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.operators import quantiles
from larder.operators.joins import LookupTable
from larder.operators.ordering import add_row_numbers, add_running_totals
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where half share a key, a tenth have a null key and a third share a value."""
    return spark.range(0, 30_000, 1, 5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 997 END AS kind",
        "IF(id % 3 = 0, 2.5D, exp(pmod(xxhash64(id), 9973) / 1000D) - 50) AS value",
        "id % 7 AS weight",
    )


def test_running_totals_match_window_function(skewed):
    totals_df = add_running_totals(
        skewed, ["kind"], [F.desc("value"), "id"], ["weight"]
    )
    expected_df = skewed.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY kind ORDER BY value DESC, id) AS running_weight",
        "sum(weight) OVER (PARTITION BY kind) AS total_weight",
    )
    assert_same_rows(
        totals_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_row_numbering_of_single_group_uses_multiple_partitions(skewed):
    numbered = (
        add_row_numbers(skewed, [], ["id"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (numbered.position == numbered.id + 1).all()
    assert (numbered.group_size == len(numbered)).all()
    assert numbered.task.nunique() > 1


@pytest.mark.parametrize(
    "listed, steps", [(20_000, 500), (40, 20)], ids=["two", "many passes"]
)
def test_column_quantiles_are_exact(skewed, monkeypatch, listed, steps):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", listed)
    monkeypatch.setattr(quantiles, "SKETCH_STEPS", steps)
    percentiles = [0, 1, 25, 26, 50, 59, 60, 70, 99, 100]
    rows = skewed.toPandas()
    for column, actual in quantiles.compute_column_quantiles(
        skewed, skewed.columns, percentiles
    ).items():
        assert actual == pytest.approx(
            np.nanpercentile(rows[column], percentiles), rel=1e-12
        )


def test_column_quantiles_of_tiny_and_empty_columns(spark):
    df = spark.range(4).selectExpr(
        "IF(id = 0, 7, NULL) AS one",
        "array(1D, 2D, double('nan'), double('inf'))[int(id)] AS two",
        "double(NULL) AS none",
    )
    actual = quantiles.compute_column_quantiles(df, df.columns, [50, 100])
    assert actual == {"one": [7, 7], "two": [1.5, 2], "none": [None, None]}


def test_group_quantiles_are_exact(skewed):
    actual = quantiles.compute_group_quantiles(
        skewed, ["kind"], "value", {"q": 70}
    ).toPandas()
    expected = skewed.toPandas().groupby("kind", dropna=False).value.quantile(0.7)
    pd.testing.assert_series_equal(
        actual.set_index("kind").q.sort_index(), expected.rename("q")
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, skewed, how):
    df = skewed.where("id < 3000")
    lookup_df = spark.range(600).selectExpr("id % 500 AS kind", "id AS entry")
    lookup = LookupTable(lookup_df, ["kind"])
    assert not lookup.is_small
    assert_same_rows(
        lookup.join(df, how).toArrow(), df.join(lookup_df, "kind", how).toArrow()
    )


def test_lookup_size_is_measured_in_bytes_not_rows(spark):
    wide_df = spark.range(70).selectExpr(
        "id", "array(struct(repeat('x', 1000000) AS text)) AS texts"
    )
    assert not LookupTable(wide_df, ["id"]).is_small
    assert LookupTable(spark.range(100_000), ["id"]).is_small
