"""Command-line interface: a subcommand per job in `commands`, plus `query` for named queries.

Options are generated from each function's signature, so the two always stay in sync.
"""

import inspect
import logging
import os
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import is_dataclass
from datetime import date, datetime
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast import commands
from cohortcast.catalog import named_queries, public_functions
from cohortcast.jobs import alerts
from cohortcast.operators.quality import BatchRejected
from cohortcast.session import build_session

WEBHOOK_ENV_VAR = "COHORTCAST_ALERT_WEBHOOK"
EXIT_FAILED, EXIT_BLOCKED = 1, 3


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _argparse_kwargs(annotation: object) -> dict:
    """Map a type annotation to the `add_argument` keyword arguments that parse it."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    if origin is UnionType:
        return _argparse_kwargs(type_args[0])
    if origin in (Sequence, tuple):
        return {"nargs": "+", **_argparse_kwargs(type_args[0])}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_options(add_argument: Callable, function: Callable) -> None:
    """Add an option per function parameter or dataclass field, skipping dataclass-typed ones."""
    for parameter in _get_cli_parameters(function):
        if is_dataclass(parameter.annotation):
            continue
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
        flag = "--" + parameter.name.replace("_", "-")
        add_argument(flag, **option_kwargs, **_argparse_kwargs(parameter.annotation))


def _kwargs_from_options(function: Callable, options: dict) -> dict:
    """Build the keyword arguments for `function` from the options added by `_add_options`."""
    param_types = {
        parameter.name: parameter.annotation
        for parameter in _get_cli_parameters(function)
    }
    return {
        name: (
            param_type(**_kwargs_from_options(param_type, options))
            if is_dataclass(param_type)
            else options[name]
        )
        for name, param_type in param_types.items()
    }


def _add_command(
    add_parser: Callable[..., ArgumentParser], name: str, function: Callable
) -> None:
    docstring = inspect.getdoc(function)
    parser = add_parser(
        name,
        help=docstring.splitlines()[0].replace("%", "%%"),
        description=docstring,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(function=function)
    _add_options(parser.add_argument, function)
    for parameter in _get_cli_parameters(function):
        if is_dataclass(config_class := parameter.annotation):
            group = parser.add_argument_group(
                parameter.name, inspect.getdoc(config_class)
            )
            _add_options(group.add_argument, config_class)
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--out", help="write all rows to this new folder, not a preview"
        )
        parser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands and queries."""
    parser = ArgumentParser(prog="cohortcast", description=commands.__doc__)
    command_subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, command in public_functions(commands).items():
        _add_command(command_subparsers.add_parser, name.replace("_", "-"), command)
    query_parser = command_subparsers.add_parser(
        "query", help="Run a report, audit, backtest or model by name."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, query in named_queries().items():
        _add_command(query_subparsers.add_parser, name, query)
    return parser


def _export(df: DataFrame, output_dir: str, file_format: str) -> None:
    """Write `df` to `output_dir`. For CSV, serialize arrays as JSON and preserve whitespace."""
    if file_format != "csv":
        df.write.save(output_dir, file_format)
        return
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.withColumns(json_columns).write.csv(
        output_dir, header=True, escape='"', **whitespace_options
    )


def _output_result(result: DataFrame | str | None, options: dict) -> None:
    if not isinstance(result, DataFrame):
        if result:
            print(result)
    elif options["out"]:
        _export(result, options["out"], options["format"])
    else:
        result.show(truncate=60)


@contextmanager
def _alerts_to_webhook() -> Iterator[None]:
    url = os.environ.get(WEBHOOK_ENV_VAR)
    handler = alerts.WebhookHandler(url) if url else logging.NullHandler()
    alerts.LOGGER.addHandler(handler)
    try:
        yield
    finally:
        alerts.LOGGER.removeHandler(handler)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Every failure sends an alert."""
    options = vars(build_parser().parse_args(argv))
    function = options["function"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    with _alerts_to_webhook():
        try:
            _output_result(
                function(build_session(), **_kwargs_from_options(function, options)),
                options,
            )
        except BatchRejected:
            return EXIT_BLOCKED
        except Exception as error:
            if not isinstance(error, alerts.JobFailed):
                alerts.Run(function.__name__).report("run", error)
            logging.exception("%s failed", function.__name__)
            return EXIT_FAILED
    return 0
