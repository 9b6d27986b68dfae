"""Utilities for passing size-bounded batches of rows between Spark and NumPy code on executors.

Operators that shuffle many tiny records send them as *packed rows*: one row per bucket and
batch, with that bucket's records concatenated into one binary value per field.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weekwatch.llm.arrays import binary_array, run_start_mask, flatten_to_bytes
from weekwatch.llm.frames import shuffle_partitions

BATCH_BYTES = 8 << 20
# Spark reads Parquet in batches of 4,096 rows regardless of row width. This row size gives 32 MB batches.
STORED_PACKED_ROW_BYTES = 8 << 10

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` instead of the default 64 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * size // (4 * max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows_per_slice):
            buffer.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _align_chunks_to_groups(chunks: Iterable[pa.Table], key: str) -> Iterator[pa.Table]:
    pending_group = None
    for chunk in chunks:
        table = (
            chunk if pending_group is None else pa.concat_tables([pending_group, chunk])
        )
        last_group_start = np.flatnonzero(run_start_mask(table[key].to_numpy()))[-1]
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending_group = table.slice(last_group_start)
    if pending_group is not None:
        yield pending_group


def _conform_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    existing_cols = table.column_names
    columns = [
        (
            table[field.name]
            if field.name in existing_cols
            else pa.nulls(len(table), field.type)
        )
        for field in schema
    ]
    return pa.table(columns, names=schema.names).cast(schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    size: int = BATCH_BYTES,
    unsplit: str | None = None,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``size`` bytes. Columns of ``schema`` missing from its output are null.

    Consecutive rows with the same value in the ``unsplit`` column are never split across chunks.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(batches, size)
        for chunk in _align_chunks_to_groups(chunks, unsplit) if unsplit else chunks:
            yield from _conform_to_schema(func(chunk), arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_chunks_with_state(
    df: DataFrame, func: Callable[[Iterator[pa.Table]], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Like ``map_chunks``, but ``func`` iterates over a partition's chunks and can keep state between them."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(_iter_chunks(batches, BATCH_BYTES)):
            yield from _conform_to_schema(result, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the key values and rows of each group. The caller must ensure each group fits in memory."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return _conform_to_schema(
            func({key: group[key][0].as_py() for key in keys}, group), arrow_schema
        )

    return df.groupBy(keys).applyInArrow(process_group, schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[list[dict]]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields batches of rows. Intended for file I/O."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in func(row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def bucket_count(df: DataFrame, total: int, per_bucket: int) -> int:
    """Return ``total / per_bucket`` rounded up to a positive multiple of the shuffle partition count."""
    num_partitions = shuffle_partitions(df)
    return num_partitions * max(1, -(-total // (per_bucket * num_partitions)))


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to all rows of each ``bucket``. The caller must ensure each bucket fits in memory."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _conform_to_schema(func(bucket), arrow_schema)

    return (
        df.repartitionById(shuffle_partitions(df), "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def _record_bytes(fields: Iterable[np.ndarray | pa.Array]) -> np.ndarray:
    return sum(
        (
            np.full(len(values), values.itemsize)
            if isinstance(values, np.ndarray)
            else np.diff(flatten_to_bytes(values)[1])
        )
        for values in fields
    )


def pack_records(
    buckets: np.ndarray,
    fields: dict[str, np.ndarray | pa.Array],
    max_bytes: int | None = None,
) -> pa.Table:
    """Pack records into one row per bucket. Arrow fields hold strings, which are concatenated without separators.

    If ``max_bytes`` is set, a bucket is split into rows that exceed that size by at most one record.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    is_row_start = run_start_mask(buckets[order])
    if max_bytes:
        is_row_start |= run_start_mask(
            np.cumsum(_record_bytes(fields.values())[order]) // max_bytes
        )
    row_offsets = np.append(np.flatnonzero(is_row_start), len(order))

    def pack_field(values: np.ndarray | pa.Array) -> pa.Array:
        if isinstance(values, np.ndarray):
            return binary_array(values[order], row_offsets)
        data, offsets = flatten_to_bytes(values.take(order))
        return binary_array(data, offsets[row_offsets])

    return pa.table(
        {"bucket": buckets[order[row_offsets[:-1]]]}
        | {name: pack_field(values) for name, values in fields.items()}
    )


def unpack_records(table: pa.Table, dtypes: dict[str, str]) -> dict[str, np.ndarray]:
    """Unpack a table of packed rows into one NumPy array per field."""
    return {
        name: np.require(flatten_to_bytes(table[name])[0].view(dtype), None, "A")
        for name, dtype in dtypes.items()
    }
