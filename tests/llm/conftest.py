"""Fixtures that provide small corpora and Spark settings for the corpus operator tests."""

import pytest

from tabflow.llm.queries import multilingual_tokenizer
from tests.support import database, settings


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def small_batches(spark, as_if_huge):
    """Use several tasks and small Arrow batches so that groups cross partition and batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        yield


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample documents as (id, text) pairs."""
    return database(sample_dir).execute("SELECT doc_id, text FROM documents").fetchall()


@pytest.fixture(scope="session")
def tokenizer():
    return multilingual_tokenizer()
