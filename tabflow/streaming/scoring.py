"""Streaming jobs that score bookings and join the predictions with outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tabflow.functions.dates import timestamp_ntz_literal
from tabflow.operators.classifier import Classifier
from tabflow.operators.joins import find_hot_keys, salted_join
from tabflow.operators.registry import ModelVersion
from tabflow.schema import require_columns
from tabflow.sources.tables import read_table, replace_table, write_table
from tabflow.streaming.feeds import StreamRun, deduplicate_stream
from tabflow.streaming.sinks import BATCH_ID_COL, KeyedTable, batch_partition_path

_BOOKING_COLUMNS = ("booking_id", "passenger_id", "booked_at")
_OUTCOME_COLUMNS = ("outcome_id", "passenger_id", "survived", "reported_at")


def score_bookings(
    bookings: DataFrame, version: ModelVersion, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Append one prediction per booking to a table; it is null if the booking cannot be scored."""
    predictions = _select_predictions(bookings, version.classifier).select(
        "booking_id", "passenger_id", version.id_column, "probability", "prediction"
    )
    writer = deduplicate_stream(predictions, ["booking_id"]).writeStream.format(
        "parquet"
    )
    return run.start(bookings.sparkSession, writer.option("path", table_path))


def upsert_current_predictions(
    bookings: DataFrame, classifier: Classifier, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each batch's predictions into the ``current_predictions`` table.

    The table is the only state: a late-arriving older booking never supersedes a newer one.
    """
    return run.for_each_batch(
        _select_predictions(bookings, classifier),
        current_predictions(table_path).upsert,
    )


def current_predictions(table_path: str) -> KeyedTable:
    """Return the table that holds the prediction for each passenger's latest booking."""
    return KeyedTable(table_path, "passenger_id", order=("booked_at", "booking_id"))


def match_outcomes(
    bookings: DataFrame,
    outcomes: DataFrame,
    classifier: Classifier,
    table_path: str,
    run: StreamRun,
    join_window: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Join scored bookings with labels reported within ``join_window``, and append the matches.

    Either side can arrive first and be arbitrarily late. A stream-stream join would keep both
    streams in state indefinitely, with all of a passenger's rows in one task. Instead, events are
    stored in a Parquet history table, and each batch is joined with the relevant time range of it.
    """
    require_columns(outcomes, _OUTCOME_COLUMNS, "The outcome feed")
    labels = outcomes.filter(col("survived").isin(0, 1)).select(*_OUTCOME_COLUMNS)
    scores = _select_predictions(bookings, classifier).drop("prediction")
    events = scores.unionByName(labels, allowMissingColumns=True)
    history_path = f"{run.checkpoint_path}/history"

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = replace_table(
            batch_df, batch_partition_path(history_path, batch_id)
        )
        history = read_table(
            batch_df.sparkSession, history_path, schema=new_events.schema
        )
        old_events = _filter_to_join_window(
            history.filter(col(BATCH_ID_COL) < batch_id).drop(BATCH_ID_COL),
            new_events,
            join_window,
        )
        write_table(
            _join_incrementally(new_events, old_events, join_window),
            batch_partition_path(table_path, batch_id),
        )

    return run.for_each_batch(
        deduplicate_stream(events, ["booking_id", "outcome_id"]), join_batch
    )


def _select_predictions(bookings: DataFrame, classifier: Classifier) -> DataFrame:
    require_columns(
        bookings, [*_BOOKING_COLUMNS, *classifier.spec.inputs], "The booking feed"
    )
    return classifier.score(bookings).select(
        *_BOOKING_COLUMNS, "probability", "prediction"
    )


def _filter_to_join_window(
    history: DataFrame, new_events: DataFrame, join_window: timedelta
) -> DataFrame:
    """Filter history to the time range that new events can match, enabling Parquet data skipping."""
    event_time = coalesce("booked_at", "reported_at")
    min_time, max_time = new_events.agg(F.min(event_time), F.max(event_time)).first()
    if min_time is None:
        return history.limit(0)
    return history.filter(
        col("booked_at").between(
            timestamp_ntz_literal(min_time) - join_window,
            timestamp_ntz_literal(max_time),
        )
        | col("reported_at").between(
            timestamp_ntz_literal(min_time),
            timestamp_ntz_literal(max_time) + join_window,
        )
    )


def _join_incrementally(
    new_events: DataFrame, old_events: DataFrame, join_window: timedelta
) -> DataFrame:
    """Return the pairs with at least one new event, so that each pair is emitted exactly once.

    Events are grouped into time buckets wide enough to cover the join window. A booking is joined
    only with outcomes in its own bucket and the next, never with a passenger's full history.
    """
    epoch_day = unix_date(to_date(coalesce("booked_at", "reported_at")))
    bucket = floor(epoch_day / (join_window.days + 1))
    candidate_buckets = explode(array(bucket, bucket + 1)).alias("span")

    def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
        bookings = events.select(*_BOOKING_COLUMNS, "probability", candidate_buckets)
        outcomes = events.select(*_OUTCOME_COLUMNS, bucket.alias("span"))
        return bookings.filter(isnotnull("probability")), outcomes.filter(
            isnotnull("survived")
        )

    (new_bookings, new_outcomes), (old_bookings, old_outcomes) = split_events(
        new_events
    ), split_events(old_events)
    join_keys = ["passenger_id", "span"]
    all_outcomes = new_outcomes.union(old_outcomes)
    hot_keys = find_hot_keys(join_keys, new_bookings.union(old_bookings), all_outcomes)
    pairs = salted_join(new_bookings, all_outcomes, join_keys, "inner", hot_keys).union(
        salted_join(old_bookings, new_outcomes, join_keys, "inner", hot_keys)
    )
    is_in_window = col("reported_at").between(
        col("booked_at"), col("booked_at") + join_window
    )
    return pairs.filter(is_in_window).select(
        "booking_id", "outcome_id", "passenger_id", "probability", "survived"
    )
