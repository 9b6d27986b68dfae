"""Streaming ingestion of CSV uploads into one typed table per log and a quarantine table."""

from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.catalog import EVENT_TYPES, LOGS, Log
from weekwatch.functions.times import week_start
from weekwatch.plans.intake import QUARANTINE_SCHEMA, unusable_entries
from weekwatch.session import concurrently, union_all
from weekwatch.sources.uploads import (
    Uploads,
    filter_by_logs,
    parse_upload_entries,
    unpack_uploads,
)
from weekwatch.storage.files import join_path
from weekwatch.storage.tables import BatchTable
from weekwatch.streaming.runner import StreamingJob, StreamSettings, start


def _ingest_schema(log: Log) -> str:
    fields = ", ".join(f"{column} {EVENT_TYPES[column]}" for column in log.fields)
    return f"log_name string, upload_id bigint, {fields}, missing_fields array<string>"


class IngestedLogs:
    """The output tables of the ingestion stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.logs = {
            name: BatchTable(spark, join_path(folder, name), _ingest_schema(log))
            for name, log in LOGS.items()
        }
        self.quarantine = BatchTable(
            spark, join_path(folder, "quarantine"), QUARANTINE_SCHEMA
        )

    def append(self, csv_uploads: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch of uploads once and append it. A retry skips tables that already committed it."""
        entries_df = parse_upload_entries(
            unpack_uploads(Uploads(loose=csv_uploads))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            entries_df.count()
            valid_df = entries_df.filter("is_record AND problem IS NULL")
            dfs_by_table = {
                table: filter_by_logs(valid_df, [name])
                for name, table in self.logs.items()
            }
            dfs_by_table[self.quarantine] = unusable_entries(entries_df)
            appends = (
                partial(table.append, df, str(batch_id))
                for table, df in dfs_by_table.items()
            )
            concurrently(entries_df.sparkSession, *appends)
        finally:
            entries_df.unpersist()

    def weekly_summary(self) -> DataFrame:
        """Count the ingested records, distinct uploads and distinct users per log and week."""
        records_df = union_all(table.read() for table in self.logs.values())
        return records_df.groupBy("log_name", week_start().alias("week_start")).agg(
            F.count("*").alias("records"),
            F.count_distinct("upload_id").alias("uploads"),
            F.count_distinct("user_name").alias("users"),
        )


def ingest_uploads(
    csv_uploads: DataFrame, folder: str, settings: StreamSettings = StreamSettings()
) -> StreamingJob:
    """Route, validate and store streamed uploads. The job's result is the weekly summary of the tables."""
    tables = IngestedLogs(csv_uploads.sparkSession, folder)
    query = start(
        csv_uploads.sparkSession,
        csv_uploads.writeStream.foreachBatch(tables.append),
        folder,
        settings,
    )
    return StreamingJob(query, tables.weekly_summary)
