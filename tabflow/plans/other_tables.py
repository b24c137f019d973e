"""Run the preprocessing and training jobs on orders and documents by changing only the config."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabflow.dataset import Dataset
from tabflow.jobs.preprocess import preprocess_rows
from tabflow.jobs.train import train_and_score
from tabflow.operators.features import RegexExtraction, FeatureSpec
from tabflow.operators.joins import join_lookup
from tabflow.plans.common import resolve_output_dir
from tabflow.sources.tables import load_table

ORDER_FEATURES = FeatureSpec(
    key="o_orderkey",
    label="label",
    features=("o_totalprice", "c_acctbal", "c_mktsegment", "priority_word"),
    mean_fills=("o_totalprice", "c_acctbal"),
    constant_fills={"c_mktsegment": "UNKNOWN"},
    extractions={"priority_word": RegexExtraction("o_orderpriority", "([A-Za-z]+)")},
    categories={"c_mktsegment": "segment_index", "priority_word": "priority_index"},
    shown=("priority_word",),
)

DOCUMENT_FEATURES = FeatureSpec(
    key="doc_id",
    label="quality",
    features=("n_chars", "lang", "source"),
    mean_fills=("n_chars",),
    categories={"lang": "lang_index", "source": "source_index"},
)


def configured_preprocess_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join orders to customers and build features for predicting order completion."""
    customers = load_table(spark, data_dir, "customer").select(
        col("c_custkey").alias("o_custkey"), "c_acctbal", "c_mktsegment"
    )
    orders = join_lookup(
        load_table(spark, data_dir, "orders"), customers, ["o_custkey"]
    )
    labelled_df = orders.withColumn(
        "label", (col("o_orderstatus") == "F").cast("double")
    )
    base_dir = resolve_output_dir(spark, output_dir)
    paths = f"{base_dir}/model_table", f"{base_dir}/readable"
    return preprocess_rows(labelled_df, Dataset(ORDER_FEATURES), *paths).select(
        "o_orderkey",
        "label",
        "o_totalprice",
        "c_acctbal",
        "priority_word",
        "segment_index",
        "priority_index",
    )


def configured_training_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a quality classifier on length, language and source, and score all documents."""
    labels = load_table(spark, data_dir, "labels")
    documents = load_table(spark, data_dir, "documents").join(labels, "doc_id", "left")
    base_dir = resolve_output_dir(spark, output_dir)
    training_result = train_and_score(
        documents,
        Dataset(DOCUMENT_FEATURES),
        f"{base_dir}/model",
        f"{base_dir}/predictions",
    )
    return training_result.predictions
