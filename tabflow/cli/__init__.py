"""Run tabflow's jobs, streams and reports. Paths may be on any file system that Spark can reach."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tabflow.cli import batch, streams
from tabflow.jobs.daily import UnfinishedTaskError

# Input and usage errors, whose messages are clear without a traceback.
_PLAIN_ERRORS = (AnalysisException, FileNotFoundError, UnfinishedTaskError, ValueError)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = ArgumentParser(prog="tabflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command_group in (batch.commands, streams.commands):
        command_group.add_to(subparsers.add_parser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabflow").setLevel(logging.INFO)
    try:
        args.handler(args)
    except _PLAIN_ERRORS as error:
        print(f"tabflow: {error}", file=sys.stderr)
        return 1
    return 0
