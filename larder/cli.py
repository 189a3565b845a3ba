"""Run a job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from larder import plans
from larder.runtime import build_session
from larder.sources.results import ResultStore

JobFunction = Callable[..., DataFrame]

PREVIEW_ROWS = 20


def jobs() -> dict[str, JobFunction]:
    """Return all jobs in `larder.plans`, keyed by name."""
    return discover_jobs(
        [
            module.name
            for module in pkgutil.iter_modules(plans.__path__, "larder.plans.")
        ]
    )


def discover_jobs(modules: Sequence[str]) -> dict[str, JobFunction]:
    """Find public functions whose first parameters are `spark` and `data`, excluding `load_*`."""
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith(("_", "load_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def main(
    argv: Sequence[str] | None = None, available: dict[str, JobFunction] | None = None
) -> None:
    available = available or jobs()
    args = _build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)

    job = available[args.job]
    parameters = dict(args.set)
    if "results_dir" in inspect.signature(job).parameters:
        parameters["results_dir"] = args.results
    spark = build_session(args.master)
    output_df = job(spark, args.data, **parameters)
    saved_df = ResultStore(spark, args.results).write(f"output/{args.job}", output_df)
    saved_df.show(PREVIEW_ROWS, truncate=40)


def _build_parser(available: dict[str, JobFunction]) -> argparse.ArgumentParser:
    summaries = [
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in available.items()
    ]
    parser = argparse.ArgumentParser(
        prog="larder",
        description="Run a job, store its output under RESULTS/output/JOB and show the first rows.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the source tables")
    parser.add_argument(
        "--results", required=True, help="folder for tables, models and reports"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as days=3",
    )
    return parser


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
