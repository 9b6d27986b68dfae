"""Copy-on-write upserts into plain Parquet tables partitioned by week.

An upsert anti-joins the existing rows against the incoming keys, then unions the incoming rows. Only the affected
partitions get a new version, so a read only has to scan the latest version of each partition.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.storage import files
from weekwatch.storage.tables import Batch, BatchTable


class _Partition(NamedTuple):
    week: str
    slice: str

    @property
    def folder(self) -> str:
        return f"week={self.week}/slice={self.slice}"


def _partition_values(path: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in path.split("/")[-3:])


class WeeklyTable:
    """A table with one row per key. ``week`` is a SQL expression for a key's partition date, which must not be null.

    Each week is hash-partitioned by key into ``slices``, and an upsert rewrites only the affected slices. The first
    upsert fixes the slice count. A ``bucketed`` table merges without shuffling existing data and needs non-null keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        week: str,
        slices: int = 1,
        bucketed: bool = False,
    ):
        schema = f"{schema}, changed_by string, week string, slice string"
        self._versions = BatchTable(
            spark, path, schema, _Partition._fields, bucket_by=keys if bucketed else ()
        )
        self.columns = self._versions.columns[:-3]
        self.keys = list(keys)
        self._spark = spark
        self._slices = slices
        self._bucketed = bucketed
        self._week = F.expr(f"string({week})").alias("week")
        self._newest: dict[_Partition, Batch] = {}
        self._next_batch = 0

    def labels(self) -> list[str]:
        """Return the labels of the committed upserts, oldest first."""
        return self._versions.labels()

    def weeks_of(self, df: DataFrame) -> list[str]:
        """Return the distinct week partitions of ``df``. Safe to collect: there is one value per calendar week."""
        return [row.week for row in df.select(self._week).distinct().collect()]

    def upsert(self, df: DataFrame, label: str, withdraw: Column | None = None) -> bool:
        """Upsert ``df``, which must have one row per key. Rows matching ``withdraw`` delete their key, if present.

        Returns False without writing if an upsert with this label is already committed.
        """
        if label in self._versions:
            return False
        is_delete = F.lit(False) if withdraw is None else withdraw.eqNullSafe(True)
        changes_df = self._filed(df, label, is_delete.alias("withdrawn")).persist()
        try:
            affected_partitions = [
                _Partition(*row)
                for row in changes_df.select(*_Partition._fields).distinct().collect()
            ]
            with self._opened(affected_partitions) as existing_df:
                return self._write(
                    self._merged(existing_df, changes_df), label, affected_partitions
                )
        finally:
            changes_df.unpersist()

    def replace(self, df: DataFrame, label: str) -> bool:
        """Replace the table's contents with ``df`` without reading existing rows. Idempotent per ``label``."""
        return self._write(
            self._versions.in_files(self._filed(df, label)), label, self._partitions()
        )

    def read(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Read the current row for each key, optionally restricted to ``weeks``."""
        return self._versions.scan(self._folders(self._partitions(weeks))).select(
            *self.columns
        )

    @contextmanager
    def in_buckets(self, weeks: Collection[str]) -> Iterator[DataFrame]:
        """Read ``weeks`` of a ``bucketed`` table. Inside the ``with`` block, a join on all keys does not shuffle it."""
        with self._opened(self._partitions(weeks)) as df:
            yield df.select(*self.columns)

    def upserted(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by the upsert ``label``, as of that commit."""
        return (
            self._versions.read([label])
            .filter(F.col("changed_by") == label)
            .select(*self.columns)
        )

    def superseded(self) -> Iterator[str]:
        """Return the superseded partition directories. The caller may delete them once no reader is using them."""
        batches = self._versions.batches()
        current_paths = {version.path for version in self._current().values()}
        return (
            version.path
            for batch in batches
            for version in self._held_by(batch).values()
            if version.path not in current_paths
        )

    def _filed(self, df: DataFrame, label: str, *extra_columns: Column) -> DataFrame:
        num_slices = files.get_or_init_setting(
            self._spark, self._versions.path, "SLICES", self._slices
        )
        slice_column = (
            F.pmod(F.xxhash64(*self.keys), F.lit(num_slices))
            .cast("string")
            .alias("slice")
        )
        return df.select(
            *self.columns,
            F.lit(label).alias("changed_by"),
            self._week,
            slice_column,
            *extra_columns,
        )

    def _merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        upserts_df = changes_df.filter("NOT withdrawn").drop("withdrawn")
        if self._bucketed:
            unchanged_df = existing_df.join(
                changes_df.select(self.keys).hint("merge"), self.keys, "left_anti"
            )
            return unchanged_df.select(upserts_df.columns).union(
                self._versions.in_files(upserts_df)
            )
        keys_df = changes_df.select(F.struct(*self.keys).alias("named"))
        unchanged_df = existing_df.join(
            keys_df,
            [existing_df[key].eqNullSafe(keys_df["named"][key]) for key in self.keys],
            "left_anti",
        )
        return self._versions.in_files(
            unchanged_df.select(upserts_df.columns).union(upserts_df)
        )

    def _write(
        self, df: DataFrame, label: str, partitions: Sequence[_Partition]
    ) -> bool:
        """Commit ``df`` as the next version of its partitions. Any ``partitions`` without rows get an empty version."""
        return self._versions.append(
            df, label, folders=[partition.folder for partition in partitions]
        )

    @contextmanager
    def _opened(self, partitions: Sequence[_Partition]) -> Iterator[DataFrame]:
        versions = self._folders(partitions)
        if self._bucketed:
            with self._versions.buckets.opened(
                [_partition_values(version.path) for version in versions]
            ) as df:
                yield df
        else:
            yield self._versions.scan(versions)

    def _partitions(self, weeks: Collection[str] | None = None) -> list[_Partition]:
        return [
            partition
            for partition in self._current()
            if weeks is None or partition.week in weeks
        ]

    def _folders(self, partitions: Sequence[_Partition]) -> list[Batch]:
        return list(filter(None, map(self._current().get, partitions)))

    def _held_by(self, batch: Batch) -> dict[_Partition, Batch]:
        partition_specs = map(
            _partition_values,
            files.glob(self._spark, batch.path, _Partition("*", "*").folder),
        )
        partitions = (
            _Partition(spec["week"], spec["slice"]) for spec in partition_specs
        )
        return {
            partition: batch._replace(
                path=files.join_path(batch.path, partition.folder)
            )
            for partition in partitions
        }

    def _current(self) -> dict[_Partition, Batch]:
        """Return the latest version of each (week, slice) partition."""
        for batch in self._versions.batches(self._next_batch):
            self._newest |= self._held_by(batch)
            self._next_batch = batch.number + 1
        return self._newest
