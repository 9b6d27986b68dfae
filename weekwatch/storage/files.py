"""Helpers for listing, writing and versioning files on the file system Spark is configured to use."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import is_instance_of
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_VERSION_PATTERN = re.compile(r"version-(\d+)")
_SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *names: str) -> str:
    """Append the path segments ``names`` to a directory or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark reports it: absolute and including the scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to an Arrow file system and path, for use inside tasks."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. Returns an empty list if the path does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}.")


def get_or_init_setting(spark: SparkSession, folder: str, name: str, first: int) -> int:
    """Return an immutable setting from its marker file in ``folder``, initializing it to ``first`` if absent."""
    if markers := glob(spark, folder, f"_{name}-*"):
        return int(markers[0].rpartition("-")[2])
    touch(spark, join_path(folder, f"_{name}-{first}"))
    return first


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file in one write, skipping the checksum file, which could become stale."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        file_system = file_system.getRawFileSystem()
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def version_path(folder: str, version: int) -> str:
    return join_path(folder, f"version-{version:06d}")


def version_number(path: str) -> int:
    return int(_VERSION_PATTERN.fullmatch(path.rpartition("/")[2])[1])


def _versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each version number in ``folder`` to its path, newest first, including uncommitted versions."""
    matches = filter(
        None, map(_VERSION_PATTERN.fullmatch, list_entry_names(spark, folder))
    )
    return dict(
        sorted(
            ((int(match[1]), join_path(folder, match[0])) for match in matches),
            reverse=True,
        )
    )


def list_committed_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each committed version number in ``folder`` to its path, oldest first."""
    names = (
        marker.split("/")[-2]
        for marker in glob(spark, folder, f"version-*/{_SUCCESS_MARKER}")
    )
    return dict(
        sorted(
            (version_number(name), join_path(folder, name))
            for name in names
            if _VERSION_PATTERN.fullmatch(name)
        )
    )


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in ``folder``, or None if there is none."""
    return next(
        (
            path
            for path in _versions(spark, folder).values()
            if exists(spark, join_path(path, _SUCCESS_MARKER))
        ),
        None,
    )


@contextmanager
def next_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path in ``folder`` for one Spark write. It becomes the ``current_version`` on success."""
    path = version_path(folder, max(_versions(spark, folder), default=0) + 1)
    yield path
    # Success markers may be disabled in the session configuration.
    if not exists(spark, join_path(path, _SUCCESS_MARKER)):
        touch(spark, join_path(path, _SUCCESS_MARKER))


def store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and return a DataFrame backed by the written files."""
    rows.write.partitionBy(*partition_by).parquet(str(folder))
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
    return stored_df.select(rows.columns) if partition_by else stored_df
