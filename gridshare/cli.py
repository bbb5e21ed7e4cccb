"""Command-line entry point for all jobs. A job's keyword parameters become its CLI options."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from gridshare import plans, streaming
from gridshare.session import build_session
from gridshare.settings import StudySettings
from gridshare.sources.tables import write_table

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs_by_name |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(jobs_by_name.items()))


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``, keyed by name."""
    jobs_by_name = {}
    for name, func in inspect.getmembers(module, inspect.isfunction):
        first_param = next(iter(inspect.signature(func).parameters), None)
        if (
            func.__module__ == module.__name__
            and first_param == "spark"
            and not name.startswith("_")
        ):
            jobs_by_name[name] = func
    return jobs_by_name


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``offered`` (the study jobs by default), then save the result or show its first rows."""
    args = vars(_build_parser(offered or jobs()).parse_args(argv))
    job, master, output_path = (args.pop(name) for name in ("job", "master", "save"))
    if "settings" in inspect.signature(job).parameters:
        fields = dataclasses.fields(StudySettings)
        args["settings"] = StudySettings(
            **{field.name: args.pop(field.name) for field in fields}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gridshare").setLevel(logging.INFO)
    result_df = job(build_session(master), **args)
    if output_path:
        write_table(result_df, output_path, "errorifexists")
    else:
        result_df.show(truncate=30)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridshare", description="Small-area demographics and job accessibility."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        subparser.add_argument(
            "--save",
            help="a new folder for the result; by default its first rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter.name, parameter.default)
    return parser


def _add_argument(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif isinstance(default, StudySettings):
        for field, value in dataclasses.asdict(default).items():
            _add_argument(parser, field, value)
    elif isinstance(default, Mapping):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=json.loads,
            default=default,
            help="a JSON object",
        )
    else:
        is_multi_value = isinstance(default, tuple)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=(
                str
                if default is None
                else type(default[0] if is_multi_value else default)
            ),
            nargs="*" if is_multi_value else None,
            default=default,
            help="default: %(default)s",
        )
