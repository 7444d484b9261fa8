"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from orderlake.cli import analysis, exchange, loading, reporting
from orderlake.cli.arguments import ARGUMENTS
from orderlake.session import build_session

log = logging.getLogger(__name__)

COMMANDS = (
    *loading.COMMANDS,
    *reporting.COMMANDS,
    *exchange.COMMANDS,
    *analysis.COMMANDS,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's name, help and options from its function."""
    parser = argparse.ArgumentParser(
        prog="orderlake", description="An order warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                **ARGUMENTS[parameter.name],
            )
    return parser
