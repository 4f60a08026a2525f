"""Run any job from the command line. Arguments are derived from the job function's signature."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from chaffline.plans import (
    cars,
    corpus,
    evaluation,
    features,
    inbox,
    search,
    totals,
    training,
    words,
)
from chaffline.session import build_session
from chaffline.streaming import watch

JOB_MODULES = (
    training,
    search,
    corpus,
    inbox,
    evaluation,
    features,
    words,
    cars,
    totals,
    watch,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the job modules' public functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then show the first rows of its result or write the full result to Parquet."""
    cli_args = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[cli_args["job"]]
    job_kwargs = {}
    for name, default in _get_parameter_defaults(job).items():
        if dataclasses.is_dataclass(default):
            job_kwargs[name] = type(default)(
                **{field: cli_args[field] for field in vars(default)}
            )
        else:
            job_kwargs[name] = cli_args[name]

    result = job(build_session(), **job_kwargs)
    if not isinstance(result, DataFrame):
        return
    if cli_args["save"]:
        result.write.parquet(cli_args["save"])
    else:
        result.show(cli_args["show"], truncate=80)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chaffline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=doc.splitlines()[0], description=doc
        )
        for name, default in _get_parameter_defaults(job).items():
            _add_argument(subparser, name, get_type_hints(job)[name], default)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def _get_parameter_defaults(job: Callable) -> dict[str, Any]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark" and parameter.kind is parameter.POSITIONAL_OR_KEYWORD
    }


def _add_argument(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    arg_type = (get_args(hint) or [hint])[0]
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif dataclasses.is_dataclass(default):
        for field, field_hint in get_type_hints(hint).items():
            _add_argument(parser, field, field_hint, getattr(default, field))
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=dt.date.fromisoformat if arg_type is dt.date else arg_type,
            nargs="+" if get_origin(hint) is Sequence else None,
            default=default,
            help=None if default is None else f"default: {default}",
        )
