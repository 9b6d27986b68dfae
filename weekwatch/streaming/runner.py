"""Run streaming queries that can be stopped and restarted without losing or duplicating rows."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weekwatch.sources.tables import SCHEMAS
from weekwatch.storage.files import join_path
from weekwatch.storage.tables import schema_ddl
from weekwatch.storage.weekly import WeeklyTable

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and partitioning settings for a streaming query.

    With an ``interval`` such as '1 minute', the query runs until stopped; otherwise it ends after processing all
    available data. Late rows are always included, so there is no watermark and state is never evicted; it is stored
    off-heap in RocksDB. Each week of the output table is split into ``table_slices`` so that a few late rows do not
    force a rewrite of the whole week. Both ``table_slices`` and ``state_partitions`` are fixed on the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None
    table_slices: int = 16


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and read its output."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


@contextmanager
def _override_session_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``folder`` if one exists."""
    conf_overrides = dict(_ROCKSDB_CONF)
    if settings.state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    # A query copies the session configuration at startup, so the original values can be restored immediately.
    with _START_LOCK, _override_session_conf(spark, conf_overrides):
        return (
            writer.option("checkpointLocation", join_path(folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )


def start_upserts(
    changes_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    settings: StreamSettings,
    week: str = "week_start",
    withdraw: Column | None = None,
) -> StreamingJob:
    """Upsert the changed rows of a streaming aggregate into the table in ``folder``, one labelled upsert per batch."""
    spark = changes_df.sparkSession
    table = WeeklyTable(
        spark,
        join_path(folder, "table"),
        schema_ddl(changes_df),
        keys,
        week,
        settings.table_slices,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, str(batch_id), withdraw):
            # The table committed this batch before a restart, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = changes_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingJob(start(spark, writer, folder, settings), table.read)
