"""Preprocess raw data into the model table and the readable feature table."""

from pyspark.sql import DataFrame, SparkSession

from tabflow.dataset import Dataset
from tabflow.execution import cached, run_concurrently
from tabflow.operators.encoding import FeatureEncoder, model_table, to_readable_table
from tabflow.passengers import DATASET
from tabflow.sources.scratch import scratch_scope
from tabflow.sources.tables import replace_table, write_table


def preprocess(
    spark: SparkSession,
    input_path: str,
    model_table_path: str,
    readable_path: str,
    dataset: Dataset = DATASET,
) -> DataFrame:
    """Build the model table and the readable table from a raw CSV, parsing it only once."""
    with scratch_scope(spark):
        raw_df = dataset.read(spark, input_path)
        return preprocess_rows(raw_df, dataset, model_table_path, readable_path)


def preprocess_rows(
    raw_df: DataFrame, dataset: Dataset, model_table_path: str, readable_path: str
) -> DataFrame:
    """Fit and apply the encoder, overwrite both tables, and return the written readable table.

    A missing column or a mean with no input values fails the job before either table is modified.
    The readable table contains every row. The model table contains only usable rows and is stored
    with the fitted statistics (``encoder_path``) and the excluded rows (``excluded_rows_path``).
    """
    spark = raw_df.sparkSession
    with scratch_scope(spark), cached(dataset.narrow(raw_df)) as projected_df:
        encoder = dataset.fit_encoder(projected_df)
        readable_df = to_readable_table(encoder.transform(projected_df), dataset.spec)
        written_df, _ = run_concurrently(
            spark,
            lambda: replace_table(readable_df, readable_path),
            lambda: _write_model_table(readable_df, encoder, model_table_path),
        )
    return written_df


def encoder_path(model_table_path: str) -> str:
    """Return the path to a model table's fitted encoder statistics, which Parquet readers skip."""
    return f"{model_table_path}/_preparation/encoder"


def excluded_rows_path(model_table_path: str) -> str:
    """Return the path to a model table's excluded rows. ``lacking`` lists their missing columns."""
    return f"{model_table_path}/_preparation/set_aside"


def _write_model_table(
    encoded_df: DataFrame, encoder: FeatureEncoder, path: str
) -> None:
    spark = encoded_df.sparkSession
    spec = encoder.spec
    write_table(model_table(encoded_df, spec), path)
    excluded_df = encoded_df.filter(~spec.is_usable()).withColumn(
        "lacking", spec.lacking()
    )
    run_concurrently(
        spark,
        lambda: write_table(excluded_df, excluded_rows_path(path)),
        lambda: encoder.save(spark, encoder_path(path)),
    )
