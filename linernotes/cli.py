"""CLI with one command per public function in ``linernotes.queries`` and ``linernotes.steps``.

A function's parameters become its arguments and options, and its docstring becomes its help text.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from linernotes import queries, steps
from linernotes.session import create_session
from linernotes.sources.scratch import scratch_scope

_HELP = {
    "data_dir": "folder with the input tables as NAME.parquet, or another job's output",
    "extracts": "folder with the three extracts",
    "staged": "folder under which the staging tables were published",
    "loaded": "folder under which the warehouse was published",
    "clustered": "folder under which the clustered tracks were published",
    "schema": "the catalog database that holds the views; made if it is missing",
    "output": "folder under which the job publishes its tables",
    "id_prefix": "what the tracks header has in place of 'source' in the names of the two ids",
    "cut_offs": "the times, in UTC and separated by commas, before which each round stops",
    "split_by": "integer columns of the answer, separated by commas, whose ranges divide it",
    "interval": "keep running, with a micro-batch this often, such as '1 minute'",
}


def get_query_functions() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.ispkg
    )
    return _get_public_functions(
        *(import_module(f"{queries.__name__}.{name}") for name in module_names)
    )


def build_parser(module: ModuleType | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per catalogue job, or per function in ``module``."""
    jobs = (
        _get_public_functions(module)
        if module
        else _get_public_functions(steps) | get_query_functions()
    )
    parser = argparse.ArgumentParser(prog="linernotes", description="Run a Spark job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, function in jobs.items():
        summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", help="new folder to write the whole result to as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, module: ModuleType | None = None) -> None:
    """Run one job, and save its result or show its first rows."""
    options = vars(build_parser(module).parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    with scratch_scope():
        result = function(create_session(), **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=60)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(name, type=arg_type, help=_HELP.get(name))
        return
    type_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=parameter.default,
        help=_HELP.get(name, "default: %(default)s"),
        **type_kwargs,
    )
