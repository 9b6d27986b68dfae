"""Drill-down queries on individual logs for investigating alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weekwatch.operators import components, lateral, mail, sequences, sketches
from weekwatch.operators.profiles import profile_from_events
from weekwatch.sources.events import to_log_events
from weekwatch.sources.tables import read_table


def _read_events(
    spark: SparkSession, data_dir: str, log_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    return to_log_events(read_table(spark, data_dir, f"{log_name}_log"), log_name, keep)


def logon_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair logons with logoffs to measure the duration of off-hours sessions."""
    return sequences.logon_sessions(_read_events(spark, data_dir, "logon"))


def shared_pc_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users who share workstations, to bound the reach of a compromised account."""
    return components.shared_pc_groups(_read_events(spark, data_dir, "logon"))


def writes_while_mounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's file writes while a removable drive was mounted."""
    device_events_df, file_events_df = (
        _read_events(spark, data_dir, log_name, keep=["pc"])
        for log_name in ("device", "file")
    )
    return sequences.writes_while_mounted(device_events_df, file_events_df)


def failures_before_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of six or more consecutive authentication failures followed by a success."""
    return sequences.failures_before_success(_read_events(spark, data_dir, "auth"))


def first_seen_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per user and week, the hosts that the user tried to access for the first time."""
    return sequences.first_seen_hosts(_read_events(spark, data_dir, "auth"))


def lateral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace lateral movement hop by hop from the first host used, for each user-week with host sprawl."""
    events_df = _read_events(spark, data_dir, "auth")
    return lateral.lateral_reach(events_df, profile_from_events(events_df, "auth"))


def approx_auth_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host counts per user, for each week and over a trailing four-week window."""
    return sketches.approx_host_counts(_read_events(spark, data_dir, "auth"))


def approx_auth_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and hosts that appear in at least 1% of authentication log rows."""
    return sketches.heavy_hitters(
        read_table(spark, data_dir, "auth_log"),
        ["user_name", "source_host", "dest_host"],
    )


def mail_recipients_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipient counts and external mail volume per user and week."""
    return mail.recipients_weekly(_read_events(spark, data_dir, "mail"))


def watch_word_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches of the company's watchlist keywords in mail, per user, week and topic."""
    return mail.watch_word_weekly(
        _read_events(spark, data_dir, "mail"),
        read_table(spark, data_dir, "watch_words"),
    )
