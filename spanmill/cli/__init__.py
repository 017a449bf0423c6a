"""Command-line interface. Run ``python -m spanmill <command> --help`` for details on each job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import spanmill
from spanmill.cli import batch, streams
from spanmill.cli.arguments import add_command
from spanmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spanmill", description=spanmill.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(level=logging.WARNING)
    options = build_parser().parse_args(argv)
    options.run(
        SparkSession.getActiveSession() or build_session(f"spanmill {options.command}"),
        options,
    )
