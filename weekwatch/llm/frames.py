"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.storage.files import (
    join_path,
    current_version,
    escape_glob,
    next_version,
    store,
)
from weekwatch.storage.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"
_ROW_GROUP_ROWS_CONF = "parquet.block.row.count.limit"
_ROWS_PER_FILE = 50_000
_SPARE_FILES = 10

StoreFn = Callable[..., DataFrame]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(join_path(data_dir, f"{table}.parquet")))


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_write_conf(
    spark: SparkSession, codec: str | None = None, group_rows: int | None = None
) -> Iterator[None]:
    requested = {
        _SHUFFLE_CLEANUP_CONF: "true",
        _PARQUET_CODEC_CONF: codec,
        _ROW_GROUP_ROWS_CONF: group_rows,
    }
    overrides = {name: value for name, value in requested.items() if value}
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(
    rows: DataFrame,
    label: str,
    codec: str | None = None,
    files: int | None = None,
    number_col: str | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """Materialize ``rows`` to the shared directory and let Spark clean up the upstream shuffle files immediately.

    ``number_col`` adds a unique row ID, assigned by the write task. A retried task may assign different IDs, so
    they must be materialized before any shuffle.
    ``group_rows`` caps the rows per Parquet row group, which limits reader memory usage for very wide rows.
    """
    if files:
        rows = rows.repartition(files)
    if number_col:
        rows = rows.withColumn(number_col, F.monotonically_increasing_id())
    with _override_write_conf(rows.sparkSession, codec, group_rows):
        return materialize(rows, label)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the committed table from ``folder``, or write the result of ``compute()`` there if none exists."""
    if committed_path := current_version(spark, folder):
        return spark.read.parquet(escape_glob(committed_path))
    rows = compute()
    with _override_write_conf(spark), next_version(spark, folder) as path:
        return store(rows, path)


def make_store_fn(rows: DataFrame) -> StoreFn:
    """Return ``stored`` configured for intermediate tables with about as many rows as the materialized ``rows``.

    This avoids writing many small files when the session has far more shuffle partitions than the tables need.
    """
    num_files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // _ROWS_PER_FILE,
    )
    return (
        stored
        if shuffle_partitions(rows) <= _SPARE_FILES * num_files
        else partial(stored, files=num_files)
    )


def nest_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any columns with the same names."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *result_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if array functions reference it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
