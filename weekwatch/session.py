"""SparkSession setup and helpers for building DataFrames and running actions concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The caller configures the master, resources and directories.

    A job generates a few hundred classes and reuses them across passes, which overflows Spark's default codegen
    cache of 100 entries. DataFrame debugging is off because capturing every Python call site only slows planning.
    """
    return (
        SparkSession.builder.appName("weekwatch")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def session_of(dfs: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(dfs.values())).sparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def for_each(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``action(name)`` concurrently for every name and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(
            names,
            concurrently(spark, *(partial(action, name) for name in names)),
            strict=True,
        )
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as fitted parameters, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
