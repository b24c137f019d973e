"""Streaming CSV ingestion and data quality monitoring for bookings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, to_date
from pyspark.sql.streaming import StreamingQuery

from tabflow.jobs.ingest import ingest_lines
from tabflow.operators.checks import ValidationRule, violates_any
from tabflow.passengers import BOOKING_RULES, LAYOUT
from tabflow.schema import Layout, require_columns
from tabflow.sources.tables import write_table
from tabflow.streaming.feeds import StreamRun, deduplicate_stream
from tabflow.streaming.sinks import batch_partition_path


def ingest_csv_lines(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    run: StreamRun,
    layout: Layout = LAYOUT,
) -> StreamingQuery:
    """Append each incoming record to either the typed table or the quarantine table."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_paths = batch_partition_path(table_path, batch_id), batch_partition_path(
            quarantine_path, batch_id
        )
        ingest_lines(batch_df, layout, *output_paths)

    return run.for_each_batch(lines, ingest_batch)


def monitor_quality(
    bookings: DataFrame,
    table_path: str,
    run: StreamRun,
    rules: Sequence[ValidationRule] = BOOKING_RULES,
    lateness_threshold: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain counts of bookings, missing ages, late arrivals and invalid rows per booking day.

    There is no watermark, so late data can update any day. The table has only one row per day,
    so every batch overwrites it in full.
    """
    required_columns = [
        "booking_id",
        "booked_at",
        "received_at",
        "age",
        *[rule.column for rule in rules],
    ]
    require_columns(bookings, required_columns, "The booking feed")
    flags = {
        "missing_age": isnull("age"),
        "late_count": col("received_at") > col("booked_at") + lateness_threshold,
        "invalid_count": violates_any(rules),
    }
    flagged_df = bookings.select(
        "booking_id",
        to_date("booked_at").alias("booked_day"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    daily_counts = (
        deduplicate_stream(flagged_df, ["booking_id"])
        .groupBy("booked_day")
        .agg(
            count("*").alias("booking_count"),
            *[count_if(name).alias(name) for name in flags],
        )
    )

    def write_counts(counts: DataFrame, _batch_id: int) -> None:
        write_table(counts, table_path)

    return run.for_each_batch(daily_counts, write_counts, mode="complete")
