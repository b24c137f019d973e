"""Data quality checks and profiling for the passengers table and incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.jobs.ingest import quarantine_invalid
from tabflow.operators.checks import count_violations, find_key_anomalies
from tabflow.operators.deliveries import infer_types, missing_headings, rejected_lines
from tabflow.operators.profile import (
    estimate_cardinality,
    estimate_quantiles,
    profile_columns,
)
from tabflow.passengers import COMMON_TITLE_RULE, FEATURES, LAYOUT, PASSENGER_RULES
from tabflow.plans.common import resolve_output_dir
from tabflow.sources.tables import load_table, replace_table


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and violations for each validation rule on the passengers table."""
    passengers = load_table(spark, data_dir, "passengers")
    return count_violations(passengers, [*PASSENGER_RULES, COMMON_TITLE_RULE])


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid passengers separately; return invalid rows and their failed rules."""
    passengers = load_table(spark, data_dir, "passengers")
    base_dir = resolve_output_dir(spark, output_dir)
    _, quarantine_df = quarantine_invalid(
        passengers, f"{base_dir}/valid", f"{base_dir}/quarantine"
    )
    return quarantine_df


def key_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, duplicates and conflicts in passenger IDs; duplicates fan out report rows."""
    return find_key_anomalies(load_table(spark, data_dir, "passengers"), "passenger_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing counts, distinct counts and value ranges for all passenger columns."""
    return profile_columns(load_table(spark, data_dir, "passengers"))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality to identify candidate categorical features."""
    passengers = FEATURES.extract(load_table(spark, data_dir, "passengers"))
    columns = [
        "passenger_id",
        "full_name",
        "sex",
        "ticket",
        "cabin",
        "embarked",
        "title",
    ]
    return estimate_cardinality(passengers, columns)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age and fare quantiles per class to expose outliers and spread a mean would hide."""
    passengers = load_table(spark, data_dir, "passengers")
    return estimate_quantiles(
        passengers, ["age", "fare"], [1, 25, 50, 75, 99], by=["pclass"]
    )


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each CSV file's header."""
    lines = load_table(spark, data_dir, "manifest_lines")
    return missing_headings(lines, [field.heading for field in LAYOUT])


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all of its records."""
    return infer_types(load_table(spark, data_dir, "manifest_lines"))


def manifest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV records that cannot be loaded, with their file, line number and reason."""
    rejected_df = rejected_lines(load_table(spark, data_dir, "manifest_lines"), LAYOUT)
    return replace_table(
        rejected_df, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )
