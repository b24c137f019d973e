"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.utils import to_java_array


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's config."""
    hadoop_path = _path_class(spark)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [status.getPath().getName() for status in statuses]


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON document to a single file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON document, returning ``None`` if the file is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports native file concatenation."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return _raw_file_system(file_system).hasPathCapability(
        hadoop_path, "fs.capability.paths.concat"
    )


@contextmanager
def parts_to_append(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path for a Spark write, then append its output to the only part file in ``folder``.

    The ``_SUCCESS`` marker is moved to ``folder`` last, once the concatenated file is complete.
    """
    staging_path = f"{folder}/_parts-{uuid.uuid4().hex}"
    yield staging_path

    file_system, staging_dir = resolve_hadoop_path(spark, staging_path)
    (target,) = _list_part_files(file_system, staging_dir.getParent())
    # HDFS only concatenates files in the same directory; the local file system needs an empty target.
    first_part, merged, marker = (
        staging_dir.suffix(f"/{name}") for name in ("start", "joined", "_SUCCESS")
    )
    sources = [first_part, *_list_part_files(file_system, staging_dir)]
    _move(file_system, target, first_part)
    raw_fs = _raw_file_system(file_system)
    raw_fs.create(merged).close()
    raw_fs.concat(
        merged, to_java_array(spark.sparkContext._gateway, _path_class(spark), sources)
    )
    _move(file_system, merged, target)
    if file_system.exists(marker):
        _move(file_system, marker, staging_dir.getParent().suffix("/_SUCCESS"))
    file_system.delete(staging_dir, True)


def _list_part_files(file_system: JavaObject, folder: JavaObject) -> list[JavaObject]:
    non_empty_files = [
        status for status in file_system.listStatus(folder) if status.getLen()
    ]
    paths = [status.getPath() for status in non_empty_files]
    return sorted(
        (path for path in paths if path.getName().startswith("part-")), key=str
    )


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _raw_file_system(file_system: JavaObject) -> JavaObject:
    return (
        file_system.getRawFileSystem()
        if "getRawFileSystem" in dir(file_system)
        else file_system
    )


def _move(file_system: JavaObject, source: JavaObject, target: JavaObject) -> None:
    if not file_system.rename(source, target):
        raise OSError(f"Could not move {source} to {target}")
