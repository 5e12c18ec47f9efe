"""Run jobs and queries from a shell or a scheduler. Each job prints a JSON summary."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventweir.cli import data, models, questions, streams
from eventweir.cli.common import FAILED, REJECTED, Command
from eventweir.errors import DatasetRejected, EventweirError
from eventweir.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("eventweir").setLevel(logging.INFO)
    try:
        return arguments.run(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
    except EventweirError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return REJECTED if isinstance(error, DatasetRejected) else FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventweir", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.add_argument("folder", help="the warehouse")
        subparser.set_defaults(run=handler)
        return subparser

    for module in (data, streams, models, questions):
        module.add_commands(add_command)
    return parser
