"""Queries on the raw collected logs: parsing, the event timeline, data quality and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import Vocabulary
from weekwatch.functions.text import body_length, keyword_hit, sender_user
from weekwatch.functions.times import parse_event_time, week_start
from weekwatch.operators import identities, quality
from weekwatch.sources.tables import read_logs, read_table
from weekwatch.storage.tables import store_version
from weekwatch.storage.workspace import new_scratch_path


def parse_mail_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's date string into a wall-clock time and week; both are null if it is unparseable."""
    dates_df = read_table(spark, data_dir, "mail_log").select("event_id", "date_text")
    parsed_df = dates_df.withColumn("event_time", parse_event_time("date_text"))
    return parsed_df.withColumn("week_start", week_start())


def mail_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's sender, body length and whether it contains a discontent keyword."""
    return read_table(spark, data_dir, "mail_log").select(
        "event_id",
        sender_user().alias("user_name"),
        body_length().alias("body_len"),
        keyword_hit(Vocabulary().keywords).alias("kw_hit"),
    )


def event_timeline(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Union all five logs into one event table for analysts to search. Each run is stored partitioned by week."""
    timeline_df = quality.event_timeline(read_logs(spark, data_dir))
    return store_version(
        timeline_df,
        folder or new_scratch_path(spark, "timeline"),
        partition_by=["week_start"],
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's rows that have no timestamp or user, are duplicates, or arrived after their week ended."""
    return quality.log_quality_report(read_logs(spark, data_dir))


def activity_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct activity or status value with the feature it maps to, to expose unmapped values."""
    return quality.activity_vocabulary(
        read_logs(spark, data_dir, ["logon", "file", "device", "auth"])
    )


def user_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose activity is split across profiles by variants of their user name."""
    return quality.user_name_variants(read_logs(spark, data_dir))


def link_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every account, machine account, mail address and display name to a person."""
    return identities.link_identities(read_logs(spark, data_dir))
