"""Streaming jobs over the five logs.

Each job stores its checkpoint and output table in ``folder`` and resumes when restarted with the same directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import SOURCE_LOGS, USER_WEEK_KEYS
from weekwatch.models.detector import ModelStore, score_profiles
from weekwatch.operators.rules import rules_for_log, with_indicators
from weekwatch.sources.events import to_log_events
from weekwatch.storage.files import join_path
from weekwatch.streaming.runner import (
    StreamingJob,
    StreamSettings,
    start,
    start_upserts,
)
from weekwatch.streaming.totals import (
    deduplicate_stream,
    running_profile,
    running_totals,
)


def host_profile(
    streams: Mapping[str, DataFrame],
    folder: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingJob:
    """Maintain the host profile. File and drive events are held in state until the user-week's first logon arrives."""
    profile_df = running_profile(
        {name: streams[name] for name in SOURCE_LOGS["host"]}, "host"
    )
    return start_upserts(profile_df, USER_WEEK_KEYS, folder, settings)


def mail_profile(
    mail: DataFrame, folder: str, settings: StreamSettings = StreamSettings()
) -> StreamingJob:
    """Maintain the mail profile and its indicators."""
    profile_df = with_indicators(
        running_profile({"mail": mail}, "mail"), rules_for_log("mail")
    )
    return start_upserts(profile_df, USER_WEEK_KEYS, folder, settings)


def auth_alerts(
    auth: DataFrame, folder: str, settings: StreamSettings = StreamSettings()
) -> StreamingJob:
    """Maintain a table of user-weeks that trigger an auth rule, deleting those that no longer trigger any."""
    rules = rules_for_log("auth")
    profile_df = with_indicators(running_profile({"auth": auth}, "auth"), rules)
    no_rule_triggered = F.expr(f"NOT ({' OR '.join(rule.name for rule in rules)})")
    return start_upserts(
        profile_df, USER_WEEK_KEYS, folder, settings, withdraw=no_rule_triggered
    )


def auth_scoring(
    auth: DataFrame,
    model_store: ModelStore,
    folder: str,
    settings: StreamSettings = StreamSettings(),
) -> StreamingJob:
    """Rescore each updated user-week with the saved auth models, without retraining."""
    profile_df = running_profile({"auth": auth}, "auth")
    scored_df = score_profiles(
        profile_df.withColumn("source", F.lit("auth")),
        {"auth": model_store.load()["auth"]},
    )
    output_df = scored_df.select(
        *profile_df.columns, "ae_err", "threshold", "ae_flag", "iso_raw"
    )
    return start_upserts(output_df, USER_WEEK_KEYS, folder, settings)


def spray_sources(
    auth: DataFrame,
    folder: str,
    settings: StreamSettings = StreamSettings(),
    fewest_users: int = 6,
) -> StreamingJob:
    """Alert on source hosts with failed logons for at least ``fewest_users`` accounts in a one-hour window.

    The window slides every 30 minutes to detect password sprays that cross an hour boundary.
    """
    keys = ["source_host", "window_start"]
    failures_df = (
        to_log_events(auth, "auth")
        .filter("success = 0 AND user_name IS NOT NULL AND src_host IS NOT NULL")
        .withColumn("hour", F.window("event_time", "60 minutes", "30 minutes"))
        .selectExpr(
            "src_host AS source_host",
            "hour.start AS window_start",
            "user_name AS users",
            "1 AS failures",
        )
    )
    totals_df = running_totals(failures_df, keys, amounts=["failures"], names=["users"])
    alerts_df = totals_df.filter(F.col("users") >= fewest_users).select(
        *keys, "users", "failures"
    )
    return start_upserts(
        alerts_df, keys, folder, settings, week="trunc(date(window_start), 'week')"
    )


def drop_redeliveries(
    log: DataFrame, folder: str, settings: StreamSettings = StreamSettings()
) -> StreamingJob:
    """Deduplicate a log's events and append them to a table, regardless of how late duplicates arrive."""
    spark = log.sparkSession
    path = join_path(folder, "table")
    events_df = deduplicate_stream(log.drop("received_at"))
    query = start(
        spark,
        events_df.writeStream.format("parquet").option("path", path),
        folder,
        settings,
    )
    return StreamingJob(
        query, lambda: spark.read.schema(events_df.schema).parquet(path)
    )
