"""Spark session and source data fixtures. TEST_DATA_DIR must contain sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from larder.ml.training import LabelledDataset
from larder.operators import joins
from larder.plans.examples import load_examples
from larder.runtime import build_session
from larder.sources.results import ResultStore
from larder.sources.schemas import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Keep small inputs in multiple partitions to exercise cross-partition logic.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        # Short jobs finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    """Write the small dataset with edge-case rows appended and return its directory."""
    tables = {
        table: pq.read_table(f"{small_data}/{table}.parquet").to_pylist()
        + EDGE_CASE_ROWS[table]
        for table in SCHEMAS
    }
    return write_sources(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def examples(spark, medium_data) -> LabelledDataset:
    return load_examples(spark, medium_data)


@pytest.fixture
def results(spark, tmp_path) -> ResultStore:
    return ResultStore(spark, str(tmp_path / "results"))


@pytest.fixture
def no_broadcast(monkeypatch) -> None:
    """Disable broadcast joins and lower the hot-key threshold to a few rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
