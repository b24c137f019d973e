"""Python data source providing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Read options: ``payloads`` (if false, payloads are skipped and returned as null),
``partition_bytes``, and ``extra_headers``, a comma-separated list of headers to expose as columns
(e.g. ``Page-Id`` becomes ``page_id``). Write options: ``file_bytes`` and the gzip compression
``level``. Any path supported by PyArrow can be used.
"""

import io
import operator
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tabflow.llm.warc_format import Record, serialize_record, gzip_member, read_records

# Standard WARC headers exposed as top-level columns, keyed by column name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}

_BATCH_BYTES = 4 * 2**20
_HTTP_HEAD_END = b"\r\n\r\n"
_COMPARISONS = {
    "EqualTo": operator.eq,
    "GreaterThan": operator.gt,
    "GreaterThanOrEqual": operator.ge,
    "LessThan": operator.lt,
    "LessThanOrEqual": operator.le,
    "StringStartsWith": str.startswith,
    "StringEndsWith": str.endswith,
    "StringContains": operator.contains,
    "In": lambda value, values: value in values or (None if None in values else False),
}
_NULL_TESTS = {"IsNull", "IsNotNull", "EqualNullSafe"}


class WarcDataSource(ds.DataSource):
    """Maps each WARC record to a row, splitting HTTP blocks into ``http_head`` and ``payload``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(WarcReader(self.options).schema)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only added to: write with mode 'append'")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    """Bin-packs whole files into partitions and filters on headers before reading each block."""

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.partition_bytes = int(options.get("partition_bytes", 32 * 2**20))
        extra_headers = filter(
            None, options.get("extra_headers", "").lower().split(",")
        )
        self.columns = {
            column: header.lower() for column, header in HEADER_COLUMNS.items()
        }
        self.columns |= {header.replace("-", "_"): header for header in extra_headers}
        self.filters: list[ds.Filter] = []
        self.schema = pa.schema(
            dict.fromkeys(self.columns, pa.string())
            | {"content_length": pa.int64(), "file": pa.string(), "offset": pa.int64()}
            | {"headers": pa.map_(pa.string(), pa.string())}
            | {"http_head": pa.binary(), "payload": pa.binary()}
        )

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [condition for condition in filters if self._can_test(condition)]
        return [condition for condition in filters if not self._can_test(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        file_system, path = _resolve_filesystem(self.path)
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file for file in entries if file.is_file and _is_archive(file.base_name)
            ]
        file_groups = [[]]
        remaining_bytes = self.partition_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self.partition_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            size += len(row.get("payload", b"")) + sum(
                map(len, row["headers"].values())
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _can_test(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._can_test(condition.child)
        is_supported = type(condition).__name__ in {*_COMPARISONS, *_NULL_TESTS}
        pushdown_columns = {*self.columns, "content_length", "file", "offset"}
        return is_supported and condition.attribute[0] in pushdown_columns

    def _rows(self, paths: list[str]) -> Iterator[dict[str, Any]]:
        file_system, _ = _resolve_filesystem(self.path)
        for path in paths:
            with io.BufferedReader(file_system.open_input_file(path), 2**20) as file:
                try:
                    yield from filter(
                        None, (self._row(path, record) for record in read_records(file))
                    )
                except ValueError as error:
                    raise ValueError(f"{path}: {error}") from error

    def _row(self, path: str, record: Record) -> dict[str, Any] | None:
        row = {
            column: record.headers.get(header)
            for column, header in self.columns.items()
        }
        row |= {
            "content_length": int(record.headers["content-length"]),
            "headers": record.headers,
        }
        row |= {"file": path, "offset": record.offset}
        if not all(_evaluate_filter(condition, row) for condition in self.filters):
            return None
        if self.payloads:
            row["payload"] = block = record.read_block()
            if (row["content_type"] or "").lower().startswith("application/http"):
                head, separator, body = block.partition(_HTTP_HEAD_END)
                row |= {"http_head": head, "payload": body} if separator else {}
        return row


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Commit message listing the final names of the files written by one task."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes each row's header columns, ``headers``, ``http_head`` and ``payload``, where present.

    Files are staged under temporary names that readers ignore and renamed once all tasks succeed,
    so failed or retried tasks never produce duplicate records.
    """

    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", 128 * 2**20))
        self.level = int(options.get("level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        file_system, directory = _resolve_filesystem(self.path)
        file_system.create_dir(directory)
        members = (
            self._member(row) for batch in iterator for row in _iter_row_dicts(batch)
        )
        names = []
        for first_member in members:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                _pending_path(directory, names[-1]), None, 2**20
            ) as file:
                size = file.write(first_member)
                while size < self.file_bytes and (member := next(members, None)):
                    size += file.write(member)
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        file_system, directory = _resolve_filesystem(self.path)
        for name in _written_file_names(messages):
            file_system.move(_pending_path(directory, name), f"{directory}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        file_system, directory = _resolve_filesystem(self.path)
        for name in _written_file_names(messages):
            file_system.delete_file(_pending_path(directory, name))

    def _member(self, row: dict[str, Any]) -> bytes:
        headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        reserved = {
            "content-length",
            *(name.lower() for name in headers if headers[name] is not None),
        }
        extra_headers = row.get("headers") or ()
        headers |= {
            name: value for name, value in extra_headers if name.lower() not in reserved
        }
        head = (
            b"" if row.get("http_head") is None else row["http_head"] + _HTTP_HEAD_END
        )
        non_null_headers = {
            name: value for name, value in headers.items() if value is not None
        }
        return gzip_member(
            serialize_record(non_null_headers, head + (row.get("payload") or b"")),
            self.level,
        )


def _evaluate_filter(condition: ds.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where comparing with null returns ``None``."""
    if isinstance(condition, ds.Not):
        return (
            None
            if (inner := _evaluate_filter(condition.child, row)) is None
            else not inner
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition).__name__](value, condition.value)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _is_archive(name: str) -> bool:
    return name.removesuffix(".gz").endswith((".warc", ".wet", ".wat"))


def _pending_path(directory: str, name: str) -> str:
    return f"{directory}/{name}.open"


def _written_file_names(messages: list[WrittenFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _iter_row_dicts(
    batch: pa.RecordBatch, chunk_size: int = 256
) -> Iterator[dict[str, Any]]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()
