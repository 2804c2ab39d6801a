"""Command-line interface generated from job function signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from rarefold.runtime.session import build_session

Job = Callable[..., DataFrame | None]
MAX_DISPLAY_ROWS = 50


class CommandLine:
    """A CLI with one subcommand per registered job."""

    def __init__(self, program: str, description: str) -> None:
        self._parser = argparse.ArgumentParser(prog=program, description=description)
        self._commands = self._parser.add_subparsers(required=True, metavar="command")

    def command(self, job: Job) -> Job:
        """Register a function as a subcommand.

        Parameters with defaults become options, and dataclass parameters expand to one option per
        field. A SparkSession is created only for jobs that accept one.
        """
        subparser = self._commands.add_parser(
            _to_kebab_case(job.__name__), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, param_type in _resolve_types(job).items():
            default = inspect.signature(job).parameters[name].default
            if is_dataclass(param_type):
                for field in fields(param_type):
                    option = _to_kebab_case(f"--{name}_{field.name}")
                    subparser.add_argument(
                        option,
                        type=_resolve_types(param_type)[field.name],
                        default=field.default,
                    )
            elif default is not inspect.Parameter.empty:
                subparser.add_argument(
                    _to_kebab_case(f"--{name}"), type=param_type, default=default
                )
            elif param_type is not SparkSession:
                subparser.add_argument(name, type=param_type)
        return job

    def run(self, argv: Sequence[str] | None = None) -> None:
        """Run the selected subcommand and show the first rows of its result, if any."""
        args = vars(self._parser.parse_args(argv))
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("rarefold").setLevel(logging.INFO)
        job = args["job"]
        result = job(
            **{
                name: _build_argument(name, param_type, args)
                for name, param_type in _resolve_types(job).items()
            }
        )
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)


def _resolve_types(obj: Callable) -> dict[str, type]:
    """Return the type of each parameter or field, unwrapping `T | None` to `T`."""
    hints = get_type_hints(obj)
    hints.pop("return", None)
    return {name: next(iter(get_args(hint)), hint) for name, hint in hints.items()}


def _build_argument(name: str, param_type: type, args: dict[str, object]) -> object:
    if param_type is SparkSession:
        return build_session()
    if is_dataclass(param_type):
        return param_type(
            **{field.name: args[f"{name}_{field.name}"] for field in fields(param_type)}
        )
    return args[name]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
