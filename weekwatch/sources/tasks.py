"""Helpers for tasks that do their own file I/O: map over rows as dicts and read byte ranges as streams."""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from posixpath import dirname
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekwatch.storage.files import resolve_arrow_path, join_path

_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, returning the results to Spark in batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffered_bytes += _ROW_BYTES + len(result.get("content") or "")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(row)), schema
    )


class StorageError(Exception):
    """A storage failure, as opposed to a corrupt file. The task should be retried."""


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(error) from error


class _ByteRangeReader(io.RawIOBase):
    def __init__(self, path: str, offset: int, size: int | None):
        file_system, location = resolve_arrow_path(path)
        with _wrap_storage_errors():
            self._file = file_system.open_input_file(location)
        self._offset, self._position = offset, 0
        self._size = (
            self._file.size() - offset
            if size is None
            else min(size, self._file.size() - offset)
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Cannot seek before the start of a file.")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        length = min(len(buffer), self._size - self._position)
        with _wrap_storage_errors():
            data = (
                self._file.read_at(length, self._offset + self._position)
                if length > 0
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def open_file(path: str, offset: int = 0, size: int | None = None) -> BinaryIO:
    """Open a file, or ``size`` bytes from ``offset``. Storage errors stay distinct from corrupt archive errors."""
    return io.BufferedReader(_ByteRangeReader(path, offset, size), 1 << 16)


def create_file(path: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent folder if needed."""
    file_system, location = resolve_arrow_path(path)
    file_system.create_dir(dirname(location))
    return file_system.open_output_stream(
        location, compression=None, buffer_size=1 << 20
    )


class ScratchFile:
    """An append-only file in a shared ``folder`` for one task attempt, created lazily on the first write."""

    def __init__(self, folder: str):
        self.path = join_path(folder, uuid.uuid4().hex)
        self.size = 0
        self._stream = None

    def append(self, data: bytes) -> None:
        with _wrap_storage_errors():
            self._stream = self._stream or create_file(self.path)
            self._stream.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self._stream:
            self._stream.close()
