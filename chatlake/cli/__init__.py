"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chatlake.cli.commands import COMMANDS
from chatlake.cli.options import OPTIONS
from chatlake.jobs.timing import timed
from chatlake.session import build_session

log = logging.getLogger("chatlake")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="chatlake", description="Spark jobs for chat messages."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option.rstrip("?"), **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code, creating and stopping a session if none is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    session = spark or build_session(f"chatlake {args.command}")
    try:
        with timed(args.command):
            args.run(session, args)
    except Exception:
        log.exception("giving up")
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0
