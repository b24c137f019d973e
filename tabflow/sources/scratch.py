"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabflow.sources.files import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


class _InputCache(NamedTuple):
    scope_folders: tuple[str, ...]
    tables: dict[Hashable, DataFrame]


_scope_folders: ContextVar[tuple[str, ...]] = ContextVar("scope_folders", default=())
_input_cache: ContextVar[_InputCache | None] = ContextVar("reuse", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(
    spark: SparkSession, prefix: str, outlive_scope: bool = False
) -> str:
    """Create a shared directory that is deleted when its ``scratch_scope`` or the application exits.

    With ``outlive_scope`` it belongs to the parent scope, so it can hold the current scope's result.
    """
    if scopes := _scope_folders.get()[: -1 if outlive_scope else None]:
        path = f"{scopes[-1]}/{prefix}-{uuid.uuid4().hex}"
    else:
        path = new_scratch_path(spark, prefix)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if not scopes:
        file_system.deleteOnExit(hadoop_path)
    return path


def stored(df: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet using ``create_temporary_folder``, and read it back.

    This truncates the lineage like a checkpoint, but preserves column pruning and gives the
    planner size statistics.
    """
    path = create_temporary_folder(df.sparkSession, "stored", outlive_scope)
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated directory for ``stored`` tables in this context, and delete it on exit."""
    folder = new_scratch_path(spark, "stored")
    token = _scope_folders.set((*_scope_folders.get(), folder))
    try:
        yield
    finally:
        _scope_folders.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def reusing_inputs() -> Iterator[None]:
    """Cache inputs and their random splits across the jobs run in this context.

    The input files must not change while the context is active. Cached tables belong to the
    enclosing ``scratch_scope``, so results derived from them remain readable after it exits.
    """
    token = _input_cache.set(_InputCache(_scope_folders.get(), {}))
    try:
        yield
    finally:
        _input_cache.reset(token)


def get_or_compute(
    key: Hashable, compute: Callable[[], DataFrame], store: bool = False
) -> DataFrame:
    """Return ``compute()``. Within ``reusing_inputs``, cache it by key and materialize it if ``store`` is set."""
    if (input_cache := _input_cache.get()) is None:
        return compute()
    if key not in input_cache.tables:
        token = _scope_folders.set(input_cache.scope_folders)
        try:
            input_cache.tables[key] = stored(compute()) if store else compute()
        finally:
            _scope_folders.reset(token)
    return input_cache.tables[key]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="tabflow-")).as_uri()
