"""Feature engineering for raw passengers and bookings, as individual steps and end to end."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tabflow.functions.numeric import finite_or_null
from tabflow.operators.encoding import (
    FeatureEncoder,
    assemble,
    index_by_frequency,
    model_table,
    to_readable_table,
    save_statistics,
    unpack_features,
)
from tabflow.operators.split import Holdout
from tabflow.operators.statistics import STATISTICS_SCHEMA, fit_statistics
from tabflow.passengers import FEATURES
from tabflow.plans.common import resolve_output_dir
from tabflow.sources.tables import load_table, read_table, replace_table

_FILLS_ONLY = replace(FEATURES, categories={})
_CATEGORIES_ONLY = replace(FEATURES, mean_fills=())
_VECTOR_ELEMENTS = [f"f{index}" for index in range(len(FEATURES.features))]


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's age and fare, imputing null and non-finite values with the mean."""
    passengers = load_table(spark, data_dir, "passengers")
    imputed_df = FeatureEncoder.fit(passengers, _FILLS_ONLY).transform(passengers)
    return imputed_df.select("passenger_id", *FEATURES.mean_fills)


def constant_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's embarkation port, filling nulls with the default port."""
    passengers = load_table(spark, data_dir, "passengers")
    return passengers.select(
        "passenger_id", FEATURES.filled("embarked").alias("embarked")
    )


def regex_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's name and the title extracted from it."""
    passengers = load_table(spark, data_dir, "passengers")
    return FEATURES.extract(passengers).select("passenger_id", "full_name", "title")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's sex, port and title with their frequency-ordered indices."""
    passengers = load_table(spark, data_dir, "passengers")
    indexed_df = FeatureEncoder.fit(passengers, _CATEGORIES_ONLY).transform(passengers)
    return indexed_df.select(
        "passenger_id", *FEATURES.categories, *FEATURES.categories.values()
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpacked feature vector of each scorable passenger, including unlabelled ones."""
    encoded_df = readable_features(spark, data_dir).filter(FEATURES.is_scorable())
    vectors_df = assemble(encoded_df, FEATURES.encoded).select(
        "passenger_id", "features"
    )
    return unpack_features(vectors_df, _VECTOR_ELEMENTS)


def readable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's ID, raw label and eight encoded features."""
    passengers = load_table(spark, data_dir, "passengers")
    return to_readable_table(
        FeatureEncoder.fit(passengers, FEATURES).transform(passengers), FEATURES
    )


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age, fare and port, extract titles, and count the imputed values per row."""
    passengers = load_table(spark, data_dir, "passengers")
    missing_flags = [finite_or_null(col(name)).isNull() for name in FEATURES.mean_fills]
    missing_flags += [isnull(name) for name in FEATURES.constant_fills]
    counts_df = passengers.withColumn(
        "filled_count", sum(flag.cast("int") for flag in missing_flags)
    )
    cleaned_df = FeatureEncoder.fit(passengers, _FILLS_ONLY).transform(counts_df)
    return cleaned_df.select(
        "passenger_id", "age", "fare", "embarked", "title", "filled_count"
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the sex, port and title vocabularies, indexed by descending frequency."""
    statistics = fit_statistics(
        load_table(spark, data_dir, "passengers"), _CATEGORIES_ONLY
    )
    path = f"{resolve_output_dir(spark, output_dir)}/vocabularies"
    save_statistics(statistics, _CATEGORIES_ONLY, path)
    vocabulary_df = read_table(spark, path, schema=STATISTICS_SCHEMA)
    return vocabulary_df.withColumnRenamed("statistic", "category_index")


def ticket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the skewed, high-cardinality ticket column by frequency."""
    tickets = load_table(spark, data_dir, "passengers").select("passenger_id", "ticket")
    return index_by_frequency(tickets, "ticket", "ticket_index")


def model_table_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write usable passengers as labelled feature vectors, then read them back and unpack them."""
    model_df = model_table(readable_features(spark, data_dir), FEATURES)
    path = f"{resolve_output_dir(spark, output_dir)}/model_table"
    return unpack_features(replace_table(model_df, path), _VECTOR_ELEMENTS)


def encode_new_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode bookings using the saved means and vocabularies fitted on the passengers table."""
    path = f"{resolve_output_dir(spark, output_dir)}/encoder"
    FeatureEncoder.fit(load_table(spark, data_dir, "passengers"), FEATURES).save(
        spark, path
    )
    encoded_df = FeatureEncoder.load(spark, path).transform(
        load_table(spark, data_dir, "bookings")
    )
    return encoded_df.select("booking_id", "passenger_id", *FEATURES.encoded).distinct()


def train_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the train and test splits using statistics fitted on the train split only."""
    passengers = load_table(spark, data_dir, "passengers")
    split_df = passengers.withColumn("side", Holdout().side("passenger_id"))
    encoder = FeatureEncoder.fit(split_df.filter(col("side") == "train"), FEATURES)
    return encoder.transform(split_df).select(
        "passenger_id", "side", "survived", *FEATURES.encoded
    )
