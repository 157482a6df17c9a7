"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType, UnionType

from shelfspark.plans import (
    analytics,
    daily,
    dashboard,
    extraction,
    loading,
    messaging,
    models,
    monitoring,
    streams,
    trends,
)
from shelfspark.session import build_session

_MODULES = (
    daily,
    extraction,
    messaging,
    loading,
    dashboard,
    analytics,
    trends,
    monitoring,
    streams,
    models,
)
_ARG_PARSERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfspark", description="Run a Spark job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(60, truncate=50)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option if the parameter can be parsed from a string. Others, such as callables, are Python-only."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    is_list = typing.get_origin(param_type) is Sequence
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = dict(default=parameter.default, help="default: %(default)s")
    if param_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif converter := _ARG_PARSERS.get(
        typing.get_args(param_type)[0] if is_list else param_type
    ):
        parser.add_argument(
            flag, type=converter, nargs="*" if is_list else None, **kwargs
        )
