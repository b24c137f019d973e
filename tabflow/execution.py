"""Helpers for running several Spark actions over the same data."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_shared_shuffles(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same rows and partitions that reuses shuffles across actions.

    Nothing is cached and lineage is preserved. This blocks column pruning, so select columns first.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    shared_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(shared_jdf, spark)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum partition size in bytes for file scans."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
