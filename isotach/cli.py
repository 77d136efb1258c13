"""Command-line interface that exposes each job in :mod:`isotach.plans` as a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from isotach.loading.monthly import LoadFailure
from isotach.model import Box, FileMonth
from isotach.plans import checks, ingest, live, loads, prospecting, streams, weather
from isotach.quality.gates import GateFailure
from isotach.session import build_session

Job = Callable[..., DataFrame]
JOB_MODULES = (live, ingest, loads, checks, weather, prospecting, streams)


def jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return all jobs by name. A job is a function in a plan module that returns a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and get_type_hints(function).get("return") is DataFrame
    }


def box(text: str) -> Box:
    """Parse a bounding box from ``SOUTH,NORTH,WEST,EAST``."""
    return Box(*map(float, text.split(",")))


def month(text: str) -> FileMonth:
    """Parse a file month from ``YYYY-MM``."""
    first_day = datetime.strptime(text, "%Y-%m")
    return FileMonth(first_day.year, first_day.month)


_ARGUMENT_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "help": "as YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "help": "as YYYY-MM-DDTHH:MM, in UTC"},
    Box: {"type": box, "help": "as --box=SOUTH,NORTH,WEST,EAST"},
    FileMonth: {"type": month, "help": "as YYYY-MM"},
}
_ARGUMENT_HELP = {
    "data_dir": "the folder of input tables, or a warehouse for jobs that read only the facts",
    "output": "the warehouse to write to; without one this is a trial run",
    "warehouse_dir": "the warehouse's folder",
    "store": "the publisher's store, with a folder for each year",
    "facts_dir": "a warehouse whose facts stand in for those of the data folder",
    "grid_step": "the degrees between adjacent grid points of the facts",
    "enforce": "exit with status 1 if a check or a load fails",
    "stream": f"one of {', '.join(live.STREAM_JOBS)}",
}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional, others are options."""
    parser = argparse.ArgumentParser(
        prog="isotach", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless the launcher sets it"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    (arg_type,) = set(get_args(parameter.annotation) or [parameter.annotation]) - {
        NoneType
    }
    kwargs = {
        "help": _ARGUMENT_HELP.get(parameter.name),
        **_ARGUMENT_KWARGS_BY_TYPE.get(arg_type, {"type": arg_type}),
    }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        option = "--" + parameter.name.replace("_", "-")
        parser.add_argument(option, default=parameter.default, **kwargs)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job. Return exit status 1 if a quality gate or a monthly load fails."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job_name, save_path, master = (
        arguments.pop(name) for name in ("job", "save", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("isotach").setLevel(logging.INFO)
    try:
        result = jobs(modules)[job_name](build_session(master), **arguments)
    except (GateFailure, LoadFailure) as error:
        print(error, file=sys.stderr)
        return 1
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)
    return 0
