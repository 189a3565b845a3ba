"""Tests for the full analysis: stored results, failure handling and resumption."""

import numpy as np
import pytest

from larder.cli import jobs
from larder.sources.results import ResultStore
from larder.sources.schemas import SCHEMAS
from tests.support import write_sources


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> ResultStore:
    return ResultStore(spark, str(tmp_path_factory.mktemp("analysis")))


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.mark.parametrize(
    "name, rows",
    [
        ("ingredient_rule_summary", 1),
        ("recipe_split", 0),
        ("user_profile_upsert", 0),
        ("stream_product_prices", 0),
        ("stored_rule_suggestions", 0),
        ("ingredient_rules_by_tag", 0),
        ("recipe_market_costs", 0),
        ("market_order_recipes", 0),
    ],
)
def test_jobs_accept_empty_sources(spark, empty_data, name, rows):
    assert len(jobs()[name](spark, empty_data).collect()) == rows
