"""End-to-end batch jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import LOGS
from weekwatch.operators import reports
from weekwatch.operators.splitting import Shuffle
from weekwatch.plans import detection, routine, sweep
from weekwatch.plans.history import DecisionHistory
from weekwatch.plans.profile_store import (
    ProfileStore,
    split_into_batches,
    split_into_monthly_batches,
)
from weekwatch.plans.settings import Settings
from weekwatch.session import small_table, union_all
from weekwatch.sources.events import events_since
from weekwatch.sources.tables import read_logs, read_logs_as_stored, read_uploads
from weekwatch.storage.workspace import new_scratch_path

FIRST_NEW_WEEK = date(2025, 1, 6)

_ALIGNED_SETTINGS = Settings(shuffle=Shuffle(aligned=True))


def _run_detect_and_explain(
    spark: SparkSession,
    data_dir: str,
    log_names: Iterable[str],
    folder: str | None,
    settings: Settings = Settings(),
) -> detection.Detection:
    logs = read_logs_as_stored(spark, data_dir, log_names)
    return detection.detect_and_explain(
        logs, folder or new_scratch_path(spark, "output"), settings
    )


def detect_and_explain(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the main job on the five collected logs and return every decision with its indicators and tags."""
    return _run_detect_and_explain(spark, data_dir, LOGS, folder).explained


def detect_and_explain_uploads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the main job on the uploads. Columns are null for any source whose logs are missing."""
    result = detection.detect_and_explain_uploads(
        read_uploads(spark, data_dir), folder or new_scratch_path(spark, "output")
    )
    empty_df = small_table(spark, [], detection.MAPPING_SCHEMA)
    return empty_df if result is None else union_all([empty_df, result.explained])


def detect_with_missing_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the main job for a site that provides only authentication and mail logs."""
    return _run_detect_and_explain(spark, data_dir, ["auth", "mail"], folder).explained


def detect_top_anomalies(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the detection-only job and return the 20 most anomalous user-weeks."""
    result = detection.detect(read_logs_as_stored(spark, data_dir))
    result.write(folder or new_scratch_path(spark, "output"))
    return reports.top_anomalies(result.decisions)


def detect_aligned_top_tagged(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the main job with splits aligned across sources so votes combine, and return the top 30 with their tags."""
    return reports.top_tagged_anomalies(
        _run_detect_and_explain(
            spark, data_dir, LOGS, folder, _ALIGNED_SETTINGS
        ).explained
    )


def detect_per_person(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the main job per resolved identity instead of per user name, with splits aligned across sources."""
    logs = read_logs_as_stored(spark, data_dir)
    folder = folder or new_scratch_path(spark, "output")
    return detection.detect_and_explain(
        logs, folder, _ALIGNED_SETTINGS, per_person=True
    ).explained


def sweep_all_user_weeks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return a tagged decision for every historical user-week, each scored out of sample."""
    return sweep.sweep_all_user_weeks(
        read_logs(spark, data_dir), folder or new_scratch_path(spark, "output")
    )


def decision_history(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_new_week: date = FIRST_NEW_WEEK,
) -> DataFrame:
    """Apply the logs in weekly batches by arrival time and return all decision versions for the new user-weeks."""
    logs = read_logs(spark, data_dir)
    folder = folder or new_scratch_path(spark, "history")
    history = DecisionHistory(
        spark,
        folder,
        routine.load_or_train_models(logs, first_new_week, folder),
        first_new_week,
    )
    for week, batch in split_into_batches(
        events_since(logs, first_new_week, keep=["received_at"]), "week"
    ):
        history.apply(week, batch)
    return history.read()


def score_new_weeks(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_new_week: date = FIRST_NEW_WEEK,
) -> DataFrame:
    """Train on the weeks before ``first_new_week``, save the models, and score every later user-week."""
    return routine.score_new_weeks(
        read_logs(spark, data_dir),
        first_new_week,
        folder or new_scratch_path(spark, "routine"),
    )


def profile_store_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the logs into a profile store in monthly batches by arrival time and return the stored table."""
    store = ProfileStore(spark, folder or new_scratch_path(spark, "profile-store"))
    for batch_id, logs in split_into_monthly_batches(read_logs(spark, data_dir)):
        store.apply(batch_id, logs)
    return store.read()
