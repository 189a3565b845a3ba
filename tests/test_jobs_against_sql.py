"""Check that every job with an exact result matches its reference SQL query."""

import importlib
import importlib.util
import json
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.cli import jobs
from tests.support import assert_matches_sql


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)
    return None


JOBS = jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def executed_operators(spark, tmp_path_factory):
    """Yield a function that reads this module's executed physical operators from an event log."""
    log_dir = tmp_path_factory.mktemp("events")
    jvm = spark._jvm
    context = spark._jsc.sc()
    conf = context.getConf()
    for option in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(option, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "jobs", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)

    def collect_node_names(node):
        return {node["nodeName"]}.union(*map(collect_node_names, node["children"]))

    def get_executed_operators():
        context.listenerBus().waitUntilEmpty()
        with next(log_dir.glob("jobs*")).open() as events:
            plans = [
                json.loads(line) for line in events if "SQLExecutionStart" in line[:100]
            ]
        return set().union(
            *(collect_node_names(plan["sparkPlanInfo"]) for plan in plans)
        )

    yield get_executed_operators
    context.removeSparkListener(listener)
    listener.stop()


@pytest.fixture(scope="module")
def started(spark, awkward_data, executed_operators, request):
    """Yield futures for the selected jobs, run concurrently as they mostly idle on small tables."""
    selected_tests = {item.name for item in request.session.items}
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(JOBS[name], spark, awkward_data)
            for name in JOBS_WITH_SQL
            if f"test_job_matches_sql[{name}]" in selected_tests
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(started, awkward_data, name):
    assert_matches_sql(started[name].result(), get_reference_sql(name), awkward_data)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", ["ingredient_suggestions"])
def test_job_matches_sql_with_broadcast_disabled(spark, small_data, name):
    assert_matches_sql(
        JOBS[name](spark, small_data), get_reference_sql(name), small_data
    )


def test_jobs_avoid_cross_joins_and_row_at_a_time_python_udfs(
    spark, executed_operators
):
    def find_disallowed_operators():
        pattern = "Cartesian|NestedLoop|BatchEvalPython"
        return [name for name in executed_operators() if re.search(pattern, name)]

    assert not find_disallowed_operators()
    spark.range(2).crossJoin(spark.range(2)).count()
    assert find_disallowed_operators()
