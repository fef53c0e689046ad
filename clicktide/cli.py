"""Command-line interface for running jobs and querying a directory of tables.

Options are generated from function signatures, so adding a job requires no changes here.
"""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import SparkSession

from clicktide import jobs, plans
from clicktide.streaming.runs import StreamRun


def get_spark_functions(module: types.ModuleType) -> Iterator[Callable]:
    """Yield the public functions defined in ``module`` whose first parameter is ``spark``."""
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_public_api = function.__module__ == module.__name__ and not name.startswith(
            "_"
        )
        if (
            is_public_api
            and next(iter(inspect.signature(function).parameters)) == "spark"
        ):
            yield function


def discover_entry_points(package: types.ModuleType) -> Iterator[Callable]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        yield from get_spark_functions(importlib.import_module(module_info.name))


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield the parameters exposed as CLI options, expanding ``StreamRun`` into its fields."""
    for parameter in inspect.signature(function).parameters.values():
        if parameter.annotation is StreamRun:
            yield from _get_cli_parameters(StreamRun)
        elif parameter.annotation is not SparkSession:
            yield parameter


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if typing.get_origin(param_type) in (types.UnionType, typing.Union):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif param_type in (str, int, float):
        kwargs = {"type": param_type}
    elif typing.get_origin(param_type) is Sequence:
        kwargs = {"type": typing.get_args(param_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def add_commands(
    parser: argparse.ArgumentParser, functions: Iterable[Callable]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in functions:
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            function.__name__, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in _get_cli_parameters(function):
            _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        command.set_defaults(function=function)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clicktide", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True)
    for name, package in (("job", jobs), ("query", plans)):
        group = subparsers.add_parser(name, help=package.__doc__.splitlines()[0])
        add_commands(group, discover_entry_points(package))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    execute(build_parser().parse_args(argv))


def execute(args: argparse.Namespace) -> None:
    kwargs = vars(args)
    function, output_path, num_rows = (
        kwargs.pop(name) for name in ("function", "save", "show")
    )
    if "run" in inspect.signature(function).parameters:
        fields = {
            field.name: kwargs.pop(field.name)
            for field in dataclasses.fields(StreamRun)
        }
        kwargs["run"] = StreamRun(**fields)

    spark = SparkSession.builder.appName(f"clicktide {function.__name__}").getOrCreate()
    result = function(spark, **kwargs)
    if result is not None and output_path:
        result.write.parquet(output_path)
    if result is not None and num_rows:
        result.show(num_rows, truncate=False)
