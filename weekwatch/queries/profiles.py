"""Weekly profiles of the collected logs."""

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import SOURCE_LOGS, SOURCES
from weekwatch.operators import identities, profiles
from weekwatch.operators.tallies import compute_log_metrics, aggregate_weekly_totals
from weekwatch.session import for_each, union_all
from weekwatch.sources.tables import read_logs


def _compute_weekly_features(
    spark: SparkSession, data_dir: str, log_name: str, features: list[str]
) -> DataFrame:
    metrics = compute_log_metrics(read_logs(spark, data_dir, [log_name]))
    return profiles.features_from_totals(aggregate_weekly_totals(metrics), features)


def _profile(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return profiles.profile_of_logs(
        read_logs(spark, data_dir, SOURCE_LOGS[source]), source
    )


def logon_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logons, logoffs, distinct workstations and off-hours events per user and week."""
    return _compute_weekly_features(
        spark, data_dir, "logon", ["logons", "logoffs", "unique_pcs", "offhour_logons"]
    )


def file_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file operations, writes and bytes transferred per user and week."""
    return _compute_weekly_features(
        spark, data_dir, "file", ["file_ops", "file_writes", "bytes_total"]
    )


def device_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removable-drive events and mounts per user and week."""
    return _compute_weekly_features(
        spark, data_dir, "device", ["usb_events", "usb_mounts"]
    )


def host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logon, file and device features for every user-week in the logon log."""
    return _profile(spark, data_dir, "host")


def auth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate authentication attempts, successes, hosts and night activity per user and week."""
    return _profile(spark, data_dir, "auth")


def mail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, mean length and count of messages with discontent keywords per user and week."""
    return _profile(spark, data_dir, "mail")


def combined_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per user-week with the features of all three sources."""
    return profiles.combine_profiles(
        profiles.stacked_profiles(read_logs(spark, data_dir))
    )


def person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``combined_profile`` per person, aggregated over name variants, addresses and owned machine accounts."""
    logs = read_logs(spark, data_dir)
    identity_mapping = identities.stored_renames(logs)

    def build_source_profile(source: str) -> DataFrame:
        return profiles.as_stacked(
            identities.person_profile(logs, identity_mapping, source), source
        )

    return profiles.combine_profiles(
        union_all(for_each(spark, SOURCES, build_source_profile).values())
    )


def activity_without_logon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-weeks with file or device activity but no logon row, which the host profile excludes."""
    return profiles.activity_without_logon(
        read_logs(spark, data_dir, SOURCE_LOGS["host"])
    )
