"""CLI command registration and shared options."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tabflow.dataset import Dataset
from tabflow.passengers import DATASET

Handler = Callable[[Namespace], None]


def option(flag: str, **kwargs: Any) -> ArgumentParser:
    """Create a parent parser with a single option that commands can share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


CONF_OPTION = option(
    "--conf",
    action="append",
    default=["spark.ui.enabled=false"],
    metavar="KEY=VALUE",
    help="a Spark setting; the web UI is off unless it is turned on here",
)
DATASET_OPTION = option(
    "--dataset", help="a JSON description of a table other than passengers"
)


class CommandGroup:
    """A group of commands with shared options."""

    def __init__(self, *shared_options: ArgumentParser):
        self._shared = shared_options
        self._declared: list[tuple[Handler, str, list[ArgumentParser]]] = []

    def declare(
        self, usage: str, *options: ArgumentParser
    ) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a command handler.

        ``usage`` is the command name followed by its positional arguments.
        """

        def register(handler: Handler) -> Handler:
            self._declared.append((handler, usage, [*options, *self._shared]))
            return handler

        return register

    def add_to(self, add_parser: Callable[..., ArgumentParser]) -> None:
        """Add a subparser for each command, using the handler's docstring as help text."""
        for handler, usage, options in self._declared:
            (name, *positionals), summary = usage.split(), handler.__doc__
            parser = add_parser(
                name, help=summary, description=summary, parents=options
            )
            parser.set_defaults(handler=handler)
            for positional in positionals:
                parser.add_argument(positional)


def get_spark_session(args: Namespace) -> SparkSession:
    """Get or create the Spark session with the ``--conf`` settings applied."""
    conf = dict(setting.split("=", 1) for setting in args.conf)
    return SparkSession.builder.appName("tabflow").config(map=conf).getOrCreate()


def dataset(args: Namespace) -> Dataset:
    """Load the config given by ``--dataset``, defaulting to the passenger dataset."""
    if args.dataset is None:
        return DATASET
    return Dataset.from_dict(json.loads(Path(args.dataset).read_text(encoding="utf-8")))
