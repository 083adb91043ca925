"""List delivered files and split them into records on the executors.

Spark's built-in readers ignore names that start with ``_`` or ``.``, skip empty lines before the header, and fail or
silently drop data on a corrupt file. A load must do none of that, so files are opened through Arrow, which supports
shared mounts, HDFS and object stores. This module only finds record boundaries; Spark parses the fields.
"""

import bz2
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

LISTING_SCHEMA = "file_name string, path string, size long, modified long"
COMPRESSED_SUFFIXES = (".gz", ".bz2")

_CHUNK_BYTES = 1 << 23
_LONGEST_QUOTED_FIELD = 1 << 20
# A field is quoted only if it starts with a quote that is closed at the field's end. Any other quote is treated as a
# literal character, so an unbalanced quote affects only its own line and not the rest of the file.
_RECORD_PATTERN = re.compile(
    rb'((?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"(?=[,\r\n])|")*+)\n'
)


def list_files(folder_uri: str) -> pa.Table:
    """Recursively list a folder's files as a :data:`LISTING_SCHEMA` table, excluding Hadoop checksum files."""
    fs, folder = FileSystem.from_uri(folder_uri)
    files = [
        file
        for file in fs.get_file_info(FileSelector(folder, recursive=True))
        if file.is_file
    ]
    checksum_paths = {
        f"{file.path.removesuffix(file.base_name)}.{file.base_name}.crc"
        for file in files
    }
    files = sorted(
        (file for file in files if file.path not in checksum_paths),
        key=lambda file: file.path,
    )
    return pa.table(
        {
            "file_name": pa.array([file.base_name for file in files], pa.string()),
            "path": pa.array([file.path for file in files], pa.string()),
            "size": pa.array([file.size for file in files], pa.int64()),
            "modified": pa.array([file.mtime_ns for file in files], pa.int64()),
        }
    )


class _FileListingStreamReader(DataSourceStreamReader):
    """Uses a hash of the file listing as the offset, so any new or redelivered file triggers a micro-batch."""

    def __init__(self, folder_uri: str):
        self._folder_uri = folder_uri

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        return {
            "listing": hashlib.sha256(
                repr(list_files(self._folder_uri).to_pydict()).encode()
            ).hexdigest()
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(0)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return iter(list_files(self._folder_uri).to_batches())


class FileListingDataSource(DataSource):
    """Streaming source that emits the full file listing of the ``folder`` option's path whenever it changes."""

    @classmethod
    def name(cls) -> str:
        return "wardlens_arriving_files"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FileListingStreamReader(self.options["folder"])


@contextmanager
def _open_file(folder_uri: str, path: str) -> Iterator[BinaryIO]:
    fs, _ = FileSystem.from_uri(folder_uri)
    with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
        if path.endswith(".gz"):
            if not file.peek(1):
                raise EOFError("the file is empty")
            yield gzip.GzipFile(fileobj=file, mode="rb")
        else:
            yield (
                bz2.BZ2File(file)
                if path.endswith(".bz2") and file.peek(3).startswith(b"BZh")
                else file
            )


def inspect_file(folder_uri: str, path: str) -> tuple[bool, str | None]:
    """Return whether a file is damaged (cannot be fully read), along with any error or warning message."""
    try:
        with _open_file(folder_uri, path) as stream:
            header = _RECORD_PATTERN.match(stream.read(_LONGEST_QUOTED_FIELD) + b"\n")[
                1
            ]
            while path.endswith(COMPRESSED_SUFFIXES) and stream.read(_CHUNK_BYTES):
                pass
    except (OSError, EOFError, zlib.error) as error:
        return True, str(error)
    return False, "the header has an unclosed quote" if header.count(b'"') % 2 else None


def _iter_record_batches(stream: BinaryIO) -> Iterator[list[bytes]]:
    """Yield batches of records, buffering those near a chunk's end in case a quoted field closes in the next chunk."""
    buffer = b""
    while chunk := stream.read(_CHUNK_BYTES):
        buffer += chunk
        end = buffer.rfind(b"\n") + 1
        records = _RECORD_PATTERN.findall(buffer, 0, end)
        while records and len(buffer) - end < _LONGEST_QUOTED_FIELD:
            end -= len(records.pop()) + 1
        buffer = buffer[end:]
        yield records
    yield _RECORD_PATTERN.findall(buffer + b"\n")


def _iter_lines_in_range(
    stream: BinaryIO, start: int, end: int
) -> Iterator[list[bytes]]:
    stream.seek(max(start - 1, 0))
    if start:
        stream.readline()
    while chunk := stream.read(min(max(end - stream.tell(), 0), _CHUNK_BYTES)):
        yield (
            chunk if chunk.endswith(b"\n") else chunk + stream.readline()
        ).removesuffix(b"\n").split(b"\n")


def read_record_batches(
    folder_uri: str, path: str, byte_range: tuple[int, int] | None = None
) -> Iterator[list[bytes]]:
    """Yield a file's records in batches, without line endings. Includes the header and empty records.

    With ``byte_range`` (uncompressed files only), each line is a record and only lines starting in the range are read.
    """
    with _open_file(folder_uri, path) as stream:
        uses_crlf = stream.readline(_LONGEST_QUOTED_FIELD).endswith(b"\r\n")
        stream.seek(0)
        for records in (
            _iter_lines_in_range(stream, *byte_range)
            if byte_range
            else _iter_record_batches(stream)
        ):
            yield (
                [record.removesuffix(b"\r") for record in records]
                if uses_crlf
                else records
            )
