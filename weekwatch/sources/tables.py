"""The collector's Parquet tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import LOGS
from weekwatch.session import for_each
from weekwatch.sources.uploads import Uploads
from weekwatch.storage.files import join_path, escape_glob

_EVENT_BASE_SCHEMA = "event_id bigint, event_time timestamp_ntz, user_name string"
_RECEIVED_AT_FIELD = "received_at timestamp_ntz"

SCHEMAS = {
    "logon_log": f"{_EVENT_BASE_SCHEMA}, pc string, activity string, {_RECEIVED_AT_FIELD}",
    "file_log": f"{_EVENT_BASE_SCHEMA}, pc string, filename string, activity string, bytes bigint, {_RECEIVED_AT_FIELD}",
    "device_log": f"{_EVENT_BASE_SCHEMA}, pc string, activity string, {_RECEIVED_AT_FIELD}",
    "auth_log": (
        f"{_EVENT_BASE_SCHEMA}, source_host string, dest_host string, auth_type string, status string, {_RECEIVED_AT_FIELD}"
    ),
    "mail_log": (
        "event_id bigint, date_text string, sender string, recipients string, subject string, "
        f"body string, {_RECEIVED_AT_FIELD}"
    ),
    "csv_uploads": f"upload_id bigint, file_name string, csv_text string, {_RECEIVED_AT_FIELD}",
    "zip_uploads": f"upload_id bigint, file_name string, payload binary, {_RECEIVED_AT_FIELD}",
    "site_rules": (
        "rule_name string, feature string, comparison string, threshold double, "
        "tactic string, technique string, tech_id string"
    ),
    "watch_words": "word string, topic string",
}


def table_path(data_dir: str, table: str) -> str:
    return join_path(data_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: str, declared: bool = True
) -> DataFrame:
    """Read a table with its schema from ``SCHEMAS``, or infer the schema from its files if ``declared`` is False."""
    reader = spark.read.schema(SCHEMAS[table]) if declared else spark.read
    return reader.parquet(escape_glob(table_path(data_dir, table)))


def read_logs(
    spark: SparkSession, data_dir: str, log_names: Iterable[str] = LOGS
) -> dict[str, DataFrame]:
    """Read the collected logs in ``data_dir``, keyed by log name."""
    return for_each(
        spark, log_names, lambda name: read_table(spark, data_dir, f"{name}_log")
    )


def read_logs_as_stored(
    spark: SparkSession, data_dir: str, log_names: Iterable[str] = LOGS
) -> dict[str, DataFrame]:
    """Like ``read_logs``, but infer the schemas from the files so that a job can validate them."""
    return for_each(
        spark,
        log_names,
        lambda name: read_table(spark, data_dir, f"{name}_log", declared=False),
    )


def read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Read the upload tables for standalone CSV files and ZIP bundles."""
    return Uploads(
        read_table(spark, data_dir, "csv_uploads"),
        read_table(spark, data_dir, "zip_uploads"),
    )
