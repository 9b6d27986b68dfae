"""Hot key detection and an equi-join that handles data skew by broadcasting or salting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.session import shuffle_partitions, small_table

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20
LANE_ROWS = 50_000

_HOT_KEYS_PER_PARTITION = 16
_SALTS_PER_PARTITION = 16
_FIXED_WIDTH_TYPES = (
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row and byte limits. This scans it, so materialize it first."""
    string_cols = (
        df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    )
    row_bytes = sum(
        (F.coalesce(F.octet_length(col), F.lit(0)) for col in string_cols),
        F.lit(8 * len(df.columns)),
    )
    ((row_count, total_bytes),) = df.agg(F.count("*"), F.sum(row_bytes)).collect()
    return row_count <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would skew a shuffle, with a broadcast hint, or None if there are none.

    ``lanes`` is the number of salt buckets for each key. Regardless of table size, an unlisted key has at most
    ``LANE_ROWS`` rows or at most a sixteenth of the rows of an average shuffle partition.
    """
    return hot_keys_from_counts(rows.groupBy(*keys).count(), keys)


def hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Compute ``hot_keys`` from a table with a precomputed row ``count`` per key."""
    num_partitions = shuffle_partitions(key_counts.sparkSession)
    num_salts = F.expr(
        f"int(least(ceil(count / {LANE_ROWS}), {_SALTS_PER_PARTITION * num_partitions})) AS lanes"
    )
    hot_df = (
        key_counts.filter(f"count > {LANE_ROWS}")
        .orderBy(F.desc("count"))
        .limit(_HOT_KEYS_PER_PARTITION * num_partitions)
    )
    hot_df = hot_df.select(*keys, num_salts)
    hot_rows = hot_df.collect()
    return (
        F.broadcast(
            small_table(key_counts.sparkSession, hot_rows, hot_df.schema.toDDL())
        )
        if hot_rows
        else None
    )


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    find_hot_keys: Callable[[DataFrame, Sequence[str]], DataFrame | None] = hot_keys,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a materialized ``lookup`` with few rows per key.

    ``lookup`` is broadcast if it passes ``fits_broadcast``. Otherwise both sides are shuffled: hot keys in
    ``rows`` are salted, and only their ``lookup`` rows are replicated to every salt bucket. ``how`` may be any
    join type that does not preserve unmatched ``lookup`` rows.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    hot_df = find_hot_keys(rows, on)
    if hot_df is None:
        return rows.join(lookup, on, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salt_counts = hot_df.select(
            F.struct(*on).alias("_hot_key"), F.col("lanes").alias("_lanes")
        )
        with_salt_counts = df.join(
            salt_counts, F.struct(*on) == F.col("_hot_key"), "left"
        ).fillna({"_lanes": 1})
        return with_salt_counts.withColumn("_lane", salt).drop("_hot_key", "_lanes")

    # Hashing the input partition ID spreads out exact duplicates, and a retried task assigns the same salts.
    salted = add_salt(
        rows,
        F.pmod(
            F.xxhash64(*hashable_columns(rows), F.spark_partition_id()), "_lanes"
        ).cast("int"),
    )
    replicated = add_salt(lookup, F.expr("explode(sequence(0, _lanes - 1))"))
    return salted.join(replicated, [*on, "_lane"], how).drop("_lane")


def hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns in a form that ``xxhash64`` accepts, casting those that contain a map to string."""
    columns = (
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in rows.dtypes
    )
    return [
        column.cast("string") if "map<" in dtype else column
        for column, dtype in columns
    ]
