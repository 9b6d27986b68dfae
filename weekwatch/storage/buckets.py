"""Parquet folders bucketed by a key, so that joins and windows on that key avoid a shuffle.

Spark tracks bucketing only for catalog tables, so a folder is registered as a uniquely named external table
for the duration of a write or join. Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from weekwatch.functions.literals import sql_text
from weekwatch.session import shuffle_partitions
from weekwatch.storage import files

MAX_BUCKETS = 2048


class BucketedFolder:
    """A Parquet folder bucketed by ``key``. The ``partition_by`` columns must come last in ``schema``. The first write
    permanently sets the bucket count to the session's shuffle partition count, capped at ``MAX_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        key: Sequence[str],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._key = key

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key, with one partition per bucket."""
        return df.repartition(self._count(), *self._key)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle. This writes many files unless ``df`` comes from ``dealt`` or ``opened``."""
        with self._entered() as table:
            df.select(self._spark.table(table).columns).write.insertInto(table)

    @contextmanager
    def opened(self, partitions: Sequence[Mapping[str, str]]) -> Iterator[DataFrame]:
        """Yield a DataFrame over the given partitions. Actions on it must run inside the ``with`` block."""
        with self._entered() as table:
            specs = (
                ", ".join(
                    f"{column} = {sql_text(value)}"
                    for column, value in partition.items()
                )
                for partition in partitions
            )
            if partitions:
                self._spark.sql(
                    f"ALTER TABLE {table} ADD {' '.join(f'PARTITION ({spec})' for spec in specs)}"
                )
            yield self._spark.table(table)

    def _count(self) -> int:
        num_buckets = min(shuffle_partitions(self._spark), MAX_BUCKETS)
        return files.get_or_init_setting(
            self._spark, self._path, "BUCKETS", num_buckets
        )

    @contextmanager
    def _entered(self) -> Iterator[str]:
        table = f"weekwatch_{uuid.uuid4().hex}"
        self._spark.sql(
            f"""CREATE TABLE {table} ({self._schema}) USING parquet PARTITIONED BY ({", ".join(self._partition_by)})
                CLUSTERED BY ({", ".join(self._key)}) INTO {self._count()} BUCKETS
                LOCATION {sql_text(files.qualify_path(self._spark, self._path))}"""
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")
