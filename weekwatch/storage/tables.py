"""Append-only Parquet tables with atomic, labelled batch commits, so a job can safely stop at any point.

Each batch is written to its own directory and committed by a marker file. An interrupted write
leaves an uncommitted directory that readers ignore, and appending an already committed label
is a no-op. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekwatch.session import small_table
from weekwatch.storage import files
from weekwatch.storage.buckets import BucketedFolder

_COMMIT_MARKER = "_COMMITTED"


class Batch(NamedTuple):
    number: int
    label: str
    path: str


class BatchTable:
    """An append-only table that commits each batch label exactly once, optionally bucketed by ``bucket_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self._by_label: dict[str, Batch] = {}
        self.buckets = None
        if bucket_by:
            fields = StructType.fromDDL(f"{schema}, batch string")
            partition_columns = ["batch", *partition_by]
            ordered_schema = StructType(
                [
                    fields[name]
                    for name in sorted(
                        fields.names, key=lambda name: name in partition_by
                    )
                ]
            )
            self.buckets = BucketedFolder(
                spark, self.path, ordered_schema.toDDL(), partition_columns, bucket_by
            )

    def _refreshed(self) -> dict[str, Batch]:
        """Incrementally refresh and return the cache of committed batches by label, oldest first."""
        while new_batches := self._committed(
            f"{self._next_number():09d}-*" if self._by_label else "*"
        ):
            self._by_label.update((batch.label, batch) for batch in new_batches)
        return self._by_label

    def _next_number(self) -> int:
        return next(
            (batch.number + 1 for batch in reversed(self._by_label.values())), 0
        )

    def batches(self, start: int = 0) -> list[Batch]:
        """Return the committed batches numbered ``start`` or higher, oldest first."""
        return list(
            takewhile(
                lambda batch: batch.number >= start,
                reversed(self._refreshed().values()),
            )
        )[::-1]

    def _committed(self, pattern: str) -> list[Batch]:
        batches = []
        for marker in files.glob(
            self.spark, self.path, f"batch={pattern}/{_COMMIT_MARKER}"
        ):
            dir_name = marker.split("/")[-2]
            number, _attempt, label = dir_name.removeprefix("batch=").split("-", 2)
            batches.append(
                Batch(int(number), label, files.join_path(self.path, dir_name))
            )
        return batches

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return list(self._refreshed())

    def __contains__(self, label: str) -> bool:
        return label in self._refreshed()

    def in_files(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so ``append`` writes one file per bucket, or a few evenly sized files if unbucketed."""
        return (
            self.buckets.dealt(df)
            if self.buckets
            else df.hint("rebalance", *self.partition_by)
        )

    def append(self, df: DataFrame, label: str, folders: Sequence[str] = ()) -> bool:
        """Commit ``df`` as one batch, creating the partition directories in ``folders`` even if they are empty.

        Returns False without writing if the label is already committed.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A batch label may hold letters, digits and '_.-' only: {label!r}"
            )
        if label in self:
            return False
        batch_name = f"{self._next_number():09d}-{uuid.uuid4().hex[:12]}-{label}"
        df = df.select(*self.columns)
        batch_path = files.join_path(self.path, f"batch={batch_name}")
        if self.buckets:
            self.buckets.append(df.withColumn("batch", F.lit(batch_name)))
        else:
            df.write.partitionBy(*self.partition_by).parquet(batch_path)
        for partition_dir in folders:
            files.make_folder(self.spark, files.join_path(batch_path, partition_dir))
        files.touch(self.spark, files.join_path(batch_path, _COMMIT_MARKER))
        return True

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read ``batches``, including a ``batch`` column that sorts in commit order."""
        schema = f"{self.schema}, batch string"
        if not batches:
            return small_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(files.escape_glob(batch.path) for batch in batches))

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all committed batches, or only those with the given ``labels``."""
        batches = [
            batch for batch in self.batches() if labels is None or batch.label in labels
        ]
        return self.scan(batches).select(*self.columns)


def store_version(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append ``df`` as a new batch in ``folder``, retaining earlier batches, and read the new batch back."""
    table = BatchTable(df.sparkSession, folder, schema_ddl(df), partition_by)
    label = f"v{len(table.labels()) + 1}"
    table.append(df, label)
    return table.read([label])


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
