"""Tests that streaming output is unaffected by arrival order, restarts and replayed batches."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tabflow.operators.classifier import Classifier
from tabflow.operators.encoding import FeatureEncoder
from tabflow.operators.features import FeatureSpec
from tabflow.operators.joins import join_lookup
from tabflow.passengers import (
    BOOKING_SCHEMA,
    COLUMNS,
    FEATURES,
    OUTCOME_SCHEMA,
    PASSENGER_SCHEMA,
)
from tabflow.plans.common import load_current_model
from tabflow.schema import MissingColumnsError
from tabflow.sources.tables import read_table, create_local_table, write_table
from tabflow.streaming import sinks
from tabflow.streaming.feeds import StreamRun, read_csv_line_stream, read_parquet_stream
from tabflow.streaming.ingest import ingest_csv_lines, monitor_quality
from tabflow.streaming.learning import train_classifier_incrementally, track_statistics
from tabflow.streaming.scoring import (
    current_predictions,
    upsert_current_predictions,
    match_outcomes,
    score_bookings,
)
from tests.made_up_passengers import CSV_HEADERS, make_passenger, rows
from tests.support import (
    assert_rows,
    fit_reference_coefficients,
    mean_log_loss,
    settings,
    write_csv_file,
)

START = datetime(2024, 3, 1)


class CrashingRun(StreamRun):
    """Fails after a batch has been written but before it is committed, so it is replayed."""

    def for_each_batch(self, stream, handler, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return super().for_each_batch(stream, handle_and_crash, mode)


@dataclass
class StreamWorkspace:
    """Manages the input, output and checkpoint directories of a streaming test."""

    spark: SparkSession
    folder: Path

    def path(self, name="table"):
        return str(self.folder / name)

    def land(self, name, schema, records):
        df = create_local_table(self.spark, records, schema).coalesce(1)
        write_table(df, self.path(name), mode="append")
        return read_parquet_stream(self.spark, self.path(name), schema)

    def run(self, start_query):
        query = start_query(StreamRun(self.path("checkpoint")))
        query.awaitTermination()
        return query

    def crash_and_restart(self, start_query):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            start_query(CrashingRun(self.path("checkpoint"))).awaitTermination()
        self.run(start_query)

    def table(self, name="table"):
        return read_table(self.spark, self.path(name))


@pytest.fixture
def site(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamWorkspace(spark, tmp_path)


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return load_current_model(spark, awkward_dir)


def make_booking(booking_id, passenger_id, day, late_hours=0, **overrides):
    passenger = make_passenger(passenger_id, **overrides)
    del passenger["survived"]
    booked_at = START + timedelta(days=day)
    return (
        booking_id,
        *passenger.values(),
        booked_at,
        booked_at + timedelta(hours=late_hours),
    )


def make_outcome(outcome_id, passenger_id, day, survived=1):
    return outcome_id, passenger_id, survived, START + timedelta(days=day), START


def test_score_bookings_drops_late_duplicates(site, model):
    booking = make_booking(1, 1, day=0)
    for batch in [booking, make_booking(2, 2, day=900)], [
        booking,
        make_booking(3, 1, day=0, pclass=None),
    ]:
        stream = site.land("bookings", BOOKING_SCHEMA, batch)
        site.run(lambda run: score_bookings(stream, model, site.path(), run))
    scored = site.table().selectExpr("booking_id", "prediction is not null")
    assert_rows(scored, [(1, True), (2, True), (3, False)])


def test_duplicates_are_dropped_before_shuffle(site, model):
    stream = site.land(
        "bookings",
        BOOKING_SCHEMA,
        [make_booking(1, 1, 0)] * 5_000 + [make_booking(2, 2, 0)],
    )
    query = site.run(lambda run: score_bookings(stream, model, site.path(), run))
    (state,) = query.lastProgress.stateOperators
    assert query.lastProgress.numInputRows == 5_001
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_read_parquet_stream_fails_fast_on_missing_column(site):
    write_table(
        create_local_table(site.spark, [], BOOKING_SCHEMA).drop("fare"),
        site.path("bookings"),
    )
    with pytest.raises(MissingColumnsError, match="fare"):
        read_parquet_stream(site.spark, site.path("bookings"), BOOKING_SCHEMA)


def test_read_parquet_stream_accepts_empty_directory(site):
    assert read_parquet_stream(site.spark, str(site.folder), BOOKING_SCHEMA).isStreaming


def test_upsert_does_not_overwrite_prediction_with_older_booking(site, model):
    def start_query(run):
        return upsert_current_predictions(stream, model.classifier, site.path(), run)

    stream = site.land(
        "bookings", BOOKING_SCHEMA, [make_booking(n, n, day=5) for n in (1, 2, 3, 4)]
    )
    site.run(start_query)
    updates = [
        make_booking(5, 1, day=4),
        make_booking(6, 2, day=5),
        make_booking(0, 3, day=6),
        make_booking(7, 9, 0),
    ]
    site.land("bookings", BOOKING_SCHEMA, updates)
    site.crash_and_restart(start_query)
    current = (
        current_predictions(site.path())
        .read(site.spark)
        .select("passenger_id", "booking_id")
    )
    assert_rows(current, [(1, 1), (2, 6), (3, 0), (4, 4), (9, 7)])


def test_upsert_writes_only_batch_rows_and_compacts_full_levels(site, monkeypatch):
    monkeypatch.setattr(sinks, "SLOTS_PER_LEVEL", 2)
    table = sinks.KeyedTable(site.path(), "id", ["version"])
    for batch_id in range(4):
        batch_df = site.spark.range(100 * batch_id, 100 * batch_id + 100)
        table.upsert(batch_df.withColumn("version", lit(1)), batch_id)
    files_before = set(site.folder.rglob("*.parquet"))
    for _replay in range(2):
        table.upsert(site.spark.range(0, 400, 100).withColumn("version", lit(2)), 4)
    new_files = [
        str(file) for file in set(site.folder.rglob("*.parquet")) - files_before
    ]
    assert site.spark.read.parquet(*new_files).count() == 4
    assert_rows(
        table.read(site.spark), [(key, 1 if key % 100 else 2) for key in range(400)]
    )


def test_streaming_join_lookup_distributes_hot_key_for_large_table(site, as_if_huge):
    stream = site.land(
        "titles", "id int, title string", [(row_id, "Mr") for row_id in range(300)]
    )
    lookup_df = create_local_table(
        site.spark, [("Mr", 7), ("Dr", 8)], "title string, index int"
    )
    joined = join_lookup(stream, lookup_df, ["title"]).withColumn(
        "task", spark_partition_id()
    )
    site.run(
        lambda run: run.for_each_batch(
            joined, lambda batch_df, _: write_table(batch_df, site.path())
        )
    )
    assert_rows(
        site.table().select("id", "index"), [(row_id, 7) for row_id in range(300)]
    )
    assert site.table().select("task").distinct().count() == 3


def test_match_outcomes_emits_each_pair_once_regardless_of_arrival_order(site, model):
    def start_query(run):
        return match_outcomes(bookings, outcomes, model.classifier, site.path(), run)

    bookings = site.land(
        "bookings", BOOKING_SCHEMA, [make_booking(1, 1, 0), make_booking(3, 3, 500)]
    )
    outcomes = site.land(
        "outcomes", OUTCOME_SCHEMA, [make_outcome(20, 2, 30), make_outcome(30, 3, 500)]
    )
    site.run(start_query)
    late_outcomes = [
        make_outcome(10, 1, 0),
        make_outcome(11, 1, 30.0001),
        make_outcome(12, 1, -1),
        make_outcome(13, 1, 1, 9),
    ]
    site.land(
        "bookings", BOOKING_SCHEMA, [make_booking(2, 2, 0), make_booking(3, 3, 500)]
    )
    site.land("outcomes", OUTCOME_SCHEMA, [*late_outcomes, make_outcome(30, 3, 500)])
    site.crash_and_restart(start_query)
    assert_rows(
        site.table().select("booking_id", "outcome_id"), [(1, 10), (2, 20), (3, 30)]
    )


def test_monitor_quality_counts_late_bookings_by_event_date(site):
    def start_query(run):
        return monitor_quality(stream, site.path(), run)

    booking = make_booking(1, 1, 0, late_hours=1, age=None)
    stream = site.land(
        "bookings", BOOKING_SCHEMA, [booking, make_booking(2, 2, 365, age=3.0)]
    )
    site.run(start_query)
    site.land(
        "bookings",
        BOOKING_SCHEMA,
        [booking, make_booking(3, 3, 0, late_hours=9_000, age=101.0)],
    )
    site.crash_and_restart(start_query)
    assert_rows(
        site.table(), [(date(2024, 3, 1), 2, 1, 1, 1), (date(2025, 3, 1), 1, 0, 0, 0)]
    )


def test_csv_ingestion_is_idempotent_on_replay(site):
    def start_query(run):
        lines = read_csv_line_stream(site.spark, site.path("in"))
        return ingest_csv_lines(lines, site.path(), site.path("quarantine"), run)

    write_csv_file(site.folder / "in" / "a.csv", [CSV_HEADERS, *rows([1, 1])])
    site.run(start_query)
    write_csv_file(
        site.folder / "in" / "b.csv", [CSV_HEADERS, *rows([2]), *rows([3], fare="free")]
    )
    site.crash_and_restart(start_query)
    assert_rows(site.table().select(COLUMNS), rows([1, 1, 2]))
    assert_rows(site.table("quarantine").select("line_no", "reason"), [(3, "type")])


def test_streaming_statistics_match_batch_fit(site):
    def start_query(run):
        return track_statistics(stream, FEATURES, site.path(), run)

    stream = site.land("passengers", PASSENGER_SCHEMA, rows(range(20)))
    site.run(start_query)
    site.land("passengers", PASSENGER_SCHEMA, rows(range(10, 90)))
    site.crash_and_restart(start_query)
    streaming_encoder = FeatureEncoder.load(site.spark, site.path())
    batch_encoder = FeatureEncoder.fit(site.table("passengers"), FEATURES)
    assert streaming_encoder.listed == batch_encoder.listed
    assert streaming_encoder.means == pytest.approx(batch_encoder.means)


def test_incremental_training_is_idempotent_on_replay(site, model):
    def start_query(run):
        return train_classifier_incrementally(
            stream, model.classifier.encoder, site.path(), run
        )

    stream = site.land("passengers", PASSENGER_SCHEMA, rows(range(100)))
    site.run(start_query)
    site.land(
        "passengers", PASSENGER_SCHEMA, rows(range(100, 300)) + rows([7], survived=None)
    )
    site.crash_and_restart(start_query)
    coefficients = Classifier.load(site.spark, site.path()).coefficients
    assert coefficients.train_rows == 300
    assert coefficients.by_term(FEATURES.features)["sex"] > 1


@pytest.mark.parametrize(
    ("outlier_batch", "outlier_label"), [(None, None), (0, 0), (1, 1), (2, 0), (3, 1)]
)
def test_incremental_training_loss_is_near_optimal_with_sorted_batches_or_outliers(
    site, outlier_batch, outlier_label
):
    rng = np.random.default_rng(5)
    features = np.column_stack([rng.uniform(1, 80, 2_000), rng.integers(0, 2, 2_000)])
    labels = (rng.logistic(size=2_000) < features @ [-0.06, 2] + 1).astype(float)
    if outlier_batch is None:
        features = features[np.argsort(labels)]
        labels = np.sort(labels)
    reference_coefficients = fit_reference_coefficients(features, labels)
    if outlier_batch is not None:
        features[500 * outlier_batch, 0], labels[500 * outlier_batch] = (
            1e15,
            outlier_label,
        )
    if outlier_label == 1:
        # Age lowers the odds for all other rows, so the outlier pushes its weight only just above zero.
        reference_coefficients = np.insert(
            fit_reference_coefficients(features[:, 1:], labels), 1, 1e-13
        )

    schema = "age double, sex double, survived double"
    encoder = FeatureEncoder(
        FeatureSpec("id", "survived", ["age", "sex"]), means={}, listed={}
    )
    for batch in np.split(np.column_stack([features, labels]), 4):
        site.land("passengers", schema, batch.tolist())
    stream = read_parquet_stream(
        site.spark, site.path("passengers"), schema, files_per_batch=1
    )
    query = site.run(
        lambda run: train_classifier_incrementally(stream, encoder, site.path(), run)
    )

    coefficients = Classifier.load(site.spark, site.path()).coefficients
    loss = mean_log_loss(
        np.array([coefficients.intercept, *coefficients.weights]), features, labels
    )
    assert loss <= 1.002 * mean_log_loss(reference_coefficients, features, labels)
    assert [progress.numInputRows for progress in query.recentProgress] == [500] * 4
