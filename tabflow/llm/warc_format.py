"""Record serialization and streaming parsing for the WARC file format."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = b"WARC/1.1"

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" extra field, where crawlers store compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_SIZED_MARKS = (_GZIP_MAGIC + b"\x08\x04", b"\x0c\x00sl\x08\x00")
_CHUNK_BYTES = 2**16
_HEADER_BUFFER_BYTES = 1024


class Record(NamedTuple):
    """A WARC record with lowercase header names and a lazily read content block.

    ``read_block`` is only valid until the next record is read.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the ``Content-Length`` header."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    if any("\n" in line or "\r" in line for line in lines):
        raise ValueError(f"A WARC header holds a line break: {lines!r}")
    return _LINE_END.join([VERSION, *map(str.encode, lines), b"", block, b"", b""])


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member with its size in the header, so readers can skip it."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _SIZED_HEADER_BYTES + len(deflated) + len(trailer)
    return (
        struct.pack(_SIZED_HEADER, *_SIZED_MARKS, size, len(record))
        + deflated
        + trailer
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a plain or gzipped file, raising ``ValueError`` if corrupt or truncated.

    Content blocks are only loaded into memory on request. Unrequested blocks are skipped without
    being read if the file is uncompressed or its gzip members store their size.
    """
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while offset < file_size:
        file.seek(offset)
        prefix = file.read(_SIZED_HEADER_BYTES).ljust(_SIZED_HEADER_BYTES)
        file.seek(offset)
        *markers, member_size, _ = struct.unpack(_SIZED_HEADER, prefix)
        if not prefix.startswith(_GZIP_MAGIC):
            if (record := _read_next_record(file, offset)) is None:
                return
            offset = (
                file.tell() + int(record.headers["content-length"]) + 2 * len(_LINE_END)
            )
            yield record
        elif tuple(markers) == _SIZED_MARKS and member_size:
            yield from filter(
                None, [_read_next_record(_open_gzip_member(file), offset)]
            )
            offset += member_size
        else:
            yield from _read_member_records(_open_gzip_member(file), offset)
            offset = file.tell()
    if offset > file_size:
        raise ValueError("The last WARC record is cut off")


def _read_member_records(member: BinaryIO, offset: int) -> Iterator[Record]:
    while record := _read_next_record(member, offset):
        end = member.tell() + int(record.headers["content-length"])
        yield record
        while remaining := end - member.tell():
            _read_exactly(member, min(remaining, _CHUNK_BYTES))


def _read_next_record(stream: BinaryIO, offset: int) -> Record | None:
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"No WARC record starts at offset {offset}")
    headers, name = {}, ""
    while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and header_line[0] in " \t":
            headers[name] += " " + header_line.strip(" \t")
        else:
            name, _, value = header_line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"The WARC record at offset {offset} has no length")
    return Record(
        offset, headers, lambda: _read_exactly(stream, int(headers["content-length"]))
    )


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise ValueError("A WARC record is cut off")
    return data


def _open_gzip_member(file: BinaryIO) -> BinaryIO:
    return io.BufferedReader(_GzipMemberReader(file), _HEADER_BUFFER_BYTES)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. At EOF, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"A gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("A gzip member is cut off")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
