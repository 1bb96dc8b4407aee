"""Run jobs from the command line."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from cutline import plans, streaming
from cutline.session import build_session
from cutline.sources.store import Store

JOB_PARAMETERS = ["spark", "input_dir", "output_dir"]


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: functions in ``plans`` or ``streaming`` whose first parameters are ``JOB_PARAMETERS``."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:3] == JOB_PARAMETERS
    }


def main(argv: Sequence[str] | None = None) -> int:
    jobs = find_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return 0

    overrides = dict(args.set)
    if unknown_params := overrides.keys() - {
        param
        for name in args.jobs
        for param in _get_job_specific_parameters(jobs[name])
    }:
        parser.error(f"none of these jobs takes {', '.join(sorted(unknown_params))}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cutline").setLevel(logging.INFO)
    spark = build_session(args.master)
    for name in args.jobs:
        job_kwargs = {
            param: value
            for param, value in overrides.items()
            if param in _get_job_specific_parameters(jobs[name])
        }
        try:
            result_df = jobs[name](spark, args.input, args.output, **job_kwargs)
        except FileNotFoundError as error:
            print(f"{name}: {error}", file=sys.stderr)
            return 1
        if args.save:
            result_df = Store(spark, args.output).write_table(
                f"results/{name}", result_df
            )
        if args.show:
            result_df.show(args.show)
    return 0


def _get_job_specific_parameters(job: Callable[..., DataFrame]) -> list[str]:
    return list(inspect.signature(job).parameters)[len(JOB_PARAMETERS) :]


def _assignment(text: str) -> tuple[str, object]:
    """Parse an assignment such as ``slots=20`` or ``years=[2025,2026]``. Non-JSON values are kept as strings."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cutline", description="Admission and enrolment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run_parser = subparsers.add_parser("run", help="run jobs in the order given")
    run_parser.add_argument("jobs", nargs="+", choices=job_names, metavar="job")
    run_parser.add_argument("--input", required=True, help="folder with the raw feeds")
    run_parser.add_argument(
        "--output",
        required=True,
        help="folder for stored tables, lookups, models and reports",
    )
    run_parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    run_parser.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's own parameter",
    )
    run_parser.add_argument(
        "--save",
        action="store_true",
        help="also store each returned table under results/<job>",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of each result to print (default 20)",
    )
    return parser
