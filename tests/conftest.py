"""Shared fixtures for the Spark session and test data directories."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tabflow.operators import joins, sizes, statistics
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a zone with daylight saving time to expose unintended time zone dependencies.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Provide realistic tables, large enough for model fitting to have a well-defined optimum."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Provide small tables with many edge cases and hot keys."""
    tmp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(awkward_dir, tmp_path_factory):
    """Provide a data directory in which every table except ``saved_models`` is empty."""
    tmp_dir = tmp_path_factory.mktemp("empty")
    for name in os.listdir(awkward_dir):
        table = pq.read_table(os.path.join(awkward_dir, name))
        pq.write_table(
            table if name.startswith("saved_models") else table[:0], tmp_dir / name
        )
    return str(tmp_dir)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(statistics, "INLINE_LIMIT", 8)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, shuffle_conf):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide the sample tables with default thresholds, then the edge-case tables with lowered ones."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
