"""The commands that run streams."""

from argparse import Namespace

from pyspark.sql import DataFrame

from tabflow.cli.arguments import (
    CONF_OPTION,
    DATASET_OPTION,
    Commands,
    dataset,
    option,
    session,
)
from tabflow.operators.registry import ModelVersion
from tabflow.passengers import (
    BOOKING_SCHEMA,
    FEATURES,
    OUTCOME_SCHEMA,
    PASSENGER_SCHEMA,
)
from tabflow.sources.tables import read_table
from tabflow.streaming.feeds import StreamRun, open_deliveries, open_feed
from tabflow.streaming.ingest import load_deliveries, watch_quality
from tabflow.streaming.learning import learn_classifier, track_statistics
from tabflow.streaming.scoring import (
    keep_current_predictions,
    match_outcomes,
    score_bookings,
)

commands = Commands(
    option(
        "--checkpoint",
        required=True,
        help="the shared folder in which progress is kept",
    ),
    option(
        "--interval",
        help='keep running and look for files this often, such as "5 minutes"',
    ),
    option("--files-per-batch", type=int, help="the most files to take at a time"),
    CONF_OPTION,
)


@commands.declare("stream-ingest deliveries table quarantine", DATASET_OPTION)
def _ingest(args: Namespace) -> None:
    """Load CSV deliveries as they land, into a typed table and a quarantine."""
    lines = open_deliveries(session(args), args.deliveries, args.files_per_batch)
    layout = dataset(args).declared_layout()
    load_deliveries(
        lines, args.table, args.quarantine, _run(args), layout
    ).awaitTermination()


@commands.declare("stream-quality bookings table")
def _quality(args: Namespace) -> None:
    """Count missing values, rule violations and late arrivals per booking day."""
    watch_quality(_bookings(args), args.table, _run(args)).awaitTermination()


@commands.declare("stream-score registry bookings table")
def _score(args: Namespace) -> None:
    """Append one prediction per booking to a table, however often it is delivered."""
    score_bookings(
        _bookings(args), _model(args), args.table, _run(args)
    ).awaitTermination()


@commands.declare("stream-current registry bookings table")
def _current(args: Namespace) -> None:
    """Keep the prediction for each passenger's latest booking in a table."""
    classifier = _model(args).classifier
    keep_current_predictions(
        _bookings(args), classifier, args.table, _run(args)
    ).awaitTermination()


@commands.declare("stream-outcomes registry bookings outcomes table")
def _outcomes(args: Namespace) -> None:
    """Pair each booking's prediction with the outcomes reported within 30 days."""
    feeds = _bookings(args), _feed(args, args.outcomes, OUTCOME_SCHEMA)
    match_outcomes(
        *feeds, _model(args).classifier, args.table, _run(args)
    ).awaitTermination()


@commands.declare("stream-statistics passengers statistics")
def _statistics(args: Namespace) -> None:
    """Keep the fill means and vocabularies up to date."""
    passengers = _feed(args, args.passengers, PASSENGER_SCHEMA)
    track_statistics(
        passengers, FEATURES, args.statistics, _run(args)
    ).awaitTermination()


@commands.declare("stream-learn registry passengers model")
def _learn(args: Namespace) -> None:
    """Update a model from each batch of labelled rows, encoded as the current model does."""
    passengers = _feed(args, args.passengers, PASSENGER_SCHEMA)
    encoder = _model(args).classifier.encoder
    learn_classifier(passengers, encoder, args.model, _run(args)).awaitTermination()


def _run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval)


def _feed(args: Namespace, folder: str, schema: str) -> DataFrame:
    return open_feed(session(args), folder, schema, args.files_per_batch)


def _bookings(args: Namespace) -> DataFrame:
    return _feed(args, args.bookings, BOOKING_SCHEMA)


def _model(args: Namespace) -> ModelVersion:
    return ModelVersion.current(read_table(session(args), args.registry), FEATURES)
