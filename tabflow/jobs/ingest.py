"""Ingestion jobs. Every record is either loaded into a table or quarantined with a reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabflow.execution import cached, run_concurrently
from tabflow.operators.checks import ValidationRule, split_valid_invalid
from tabflow.operators.deliveries import accepted_records, check_files, rejected_records
from tabflow.passengers import LAYOUT, PASSENGER_RULES
from tabflow.schema import Layout
from tabflow.sources.lines import read_lines
from tabflow.sources.tables import replace_table


def ingest_deliveries(
    spark: SparkSession,
    deliveries_path: str,
    table_path: str,
    quarantine_path: str,
    layout: Layout = LAYOUT,
) -> tuple[DataFrame, DataFrame]:
    """Ingest a directory of CSV deliveries and return the typed table and the quarantine table."""
    return ingest_lines(
        read_lines(spark.read, deliveries_path), layout, table_path, quarantine_path
    )


def ingest_lines(
    lines_df: DataFrame, layout: Layout, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines of complete files once, then overwrite the typed and quarantine tables."""
    with cached(check_files(lines_df, layout)) as checked_df:
        accepted_df = replace_table(accepted_records(checked_df), table_path)
        return accepted_df, replace_table(rejected_records(checked_df), quarantine_path)


def quarantine_invalid(
    df: DataFrame,
    valid_path: str,
    quarantine_path: str,
    rules: Sequence[ValidationRule] = PASSENGER_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Write the rows that pass every rule, quarantine the rest, and return both tables."""
    valid_df, invalid_df = split_valid_invalid(df, rules)
    written_valid_df, written_invalid_df = run_concurrently(
        df.sparkSession,
        lambda: replace_table(valid_df, valid_path),
        lambda: replace_table(invalid_df, quarantine_path),
    )
    return written_valid_df, written_invalid_df
