"""Streaming jobs backfilled from the collected tables. Each returns its output table once it has caught up."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import SOURCE_LOGS
from weekwatch.functions.times import week_start
from weekwatch.models.detector import ModelStore
from weekwatch.plans.features import materialize_log_profiles
from weekwatch.plans.routine import train_on_history
from weekwatch.queries.jobs import FIRST_NEW_WEEK
from weekwatch.session import for_each
from weekwatch.sources.tables import read_logs
from weekwatch.storage.workspace import new_scratch_path
from weekwatch.streaming import ingest, jobs
from weekwatch.streaming.replay import replay, replay_settings
from weekwatch.streaming.runner import StreamingJob, StreamSettings


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str, StreamSettings], StreamingJob],
) -> DataFrame:
    stream_df = replay(spark, data_dir, table)
    return job(
        stream_df, new_scratch_path(spark, "stream"), replay_settings(spark)
    ).finish()


def stream_host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the host profile incrementally from three log streams."""
    streams = for_each(
        spark, SOURCE_LOGS["host"], lambda name: replay(spark, data_dir, f"{name}_log")
    )
    return jobs.host_profile(
        streams, new_scratch_path(spark, "stream"), replay_settings(spark)
    ).finish()


def stream_mail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mail profile and its two indicators incrementally as messages arrive."""
    return _backfill(spark, data_dir, "mail_log", jobs.mail_profile)


def stream_auth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of user-weeks that trigger an authentication rule."""
    return _backfill(spark, data_dir, "auth_log", jobs.auth_alerts)


def stream_spray_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: hosts from which many distinct accounts failed to authenticate within an hour."""
    return _backfill(spark, data_dir, "auth_log", jobs.spray_sources)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate authentication log rows that the collector redelivered."""
    return _backfill(spark, data_dir, "auth_log", jobs.drop_redeliveries)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV uploads as a stream and summarize the five typed tables by week."""
    return _backfill(spark, data_dir, "csv_uploads", ingest.ingest_uploads)


def stream_auth_scoring(
    spark: SparkSession, data_dir: str, first_new_week: date = FIRST_NEW_WEEK
) -> DataFrame:
    """Train and save auth models on the weeks before ``first_new_week``, then score the later weeks as a stream."""
    model_store = ModelStore(spark, new_scratch_path(spark, "models"))
    train_on_history(
        materialize_log_profiles(read_logs(spark, data_dir, ["auth"])),
        ["auth"],
        first_new_week,
        model_store,
    )

    def score_new_weeks(
        auth_df: DataFrame, folder: str, settings: StreamSettings
    ) -> StreamingJob:
        return jobs.auth_scoring(
            auth_df.filter(week_start() >= first_new_week),
            model_store,
            folder,
            settings,
        )

    return _backfill(spark, data_dir, "auth_log", score_new_weeks)
