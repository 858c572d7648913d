"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from stationqc.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

JOB_MODULES = (
    "morning",
    "raw_stage",
    "quality_stage",
    "reports",
    "archive",
    "downloads",
    "audits",
    "sensors",
    "review",
    "climate",
    "profiles",
    "fits",
    "learning",
    "live",
    "steps",
)

_READERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def get_weather_jobs() -> Jobs:
    """Return all weather jobs, keyed by name."""
    modules = (
        importlib.import_module(f"stationqc.plans.{name}") for name in JOB_MODULES
    )
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def discover_jobs(module: types.ModuleType) -> Jobs:
    """Return the module's public functions that take `spark` and `data_dir`, keyed by name."""
    jobs = {}
    for name, member in vars(module).items():
        is_module_function = (
            inspect.isfunction(member) and member.__module__ == module.__name__
        )
        if is_module_function and not name.startswith("_"):
            if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = member
    return jobs


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for the given jobs, defaulting to the weather jobs."""
    parser = argparse.ArgumentParser(
        "stationqc", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_weather_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="DIR", help="new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, output_dir, show_rows = (args.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationqc").setLevel(logging.INFO)

    spark = build_session()
    result_df = job(spark, **args)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.schema(result_df.schema).parquet(output_dir)
    if show_rows:
        result_df.show(show_rows)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, skipping types that cannot be parsed from a string."""
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if typing.get_origin(param_type) in (types.UnionType, typing.Union):
        param_type = typing.get_args(param_type)[0]
    is_list = typing.get_origin(param_type) is Sequence
    converter = _READERS.get(typing.get_args(param_type)[0] if is_list else param_type)
    if param_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif converter and parameter.default is parameter.empty:
        subparser.add_argument(flag, type=converter, required=True)
    elif converter:
        subparser.add_argument(
            flag,
            type=converter,
            nargs="*" if is_list else None,
            default=parameter.default,
            help="default: %(default)s",
        )
