"""Incremental scoring: train once on historical weeks, then keep a score table up to date with the saved models.

Each run treats the files written since the previous run as one batch, merges them into a profile store, and
scores only the affected user-weeks. Late-arriving rows therefore correct old scores without rereading history.
A batch's watermarks are journaled before it is applied, so an interrupted run resumes with exactly the same batch.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.catalog import SOURCE_LOGS, complete_sources
from weekwatch.models.detector import ModelStore, score_profiles
from weekwatch.operators.profiles import split_by_source
from weekwatch.plans.features import prepare_features, materialize_log_profiles
from weekwatch.plans.profile_store import ProfileStore
from weekwatch.plans.settings import Settings
from weekwatch.plans.training import fit_detectors
from weekwatch.session import for_each, session_of, small_table
from weekwatch.sources.events import LogSchemaError, events_since
from weekwatch.storage.files import join_path
from weekwatch.storage.tables import BatchTable
from weekwatch.storage.weekly import WeeklyTable

_SCORE_SCHEMA = "source string, entity_key string, z array<double>, ae_err double, threshold double, ae_flag int, iso_raw double"
_LOG_INCREMENT_SCHEMA = (
    "log_name string, store string, log_rows bigint, after bigint, until bigint"
)


def _file_modification_time(log_df: DataFrame) -> Column:
    """Return each row's file modification time in microseconds, or null if unavailable. Filters on it prune files."""
    try:
        return F.unix_micros(
            log_df.metadataColumn("_metadata")["file_modification_time"]
        )
    except AnalysisException:
        return F.lit(None).cast("bigint")


class _LogIncrement(NamedTuple):
    """Batch metadata for one log: target profile store, total row count, and ``_file_modification_time`` watermarks."""

    store: str
    log_rows: int
    after: int | None
    until: int | None

    def rows_of(self, log_df: DataFrame) -> DataFrame:
        filtered_df = (
            log_df
            if self.after is None
            else log_df.filter(_file_modification_time(log_df) > self.after)
        )
        return (
            filtered_df
            if self.until is None
            else filtered_df.filter(_file_modification_time(log_df) <= self.until)
        )


def open_score_table(spark: SparkSession, folder: str) -> WeeklyTable:
    """Open the score table in ``folder``."""
    return WeeklyTable(
        spark,
        folder,
        _SCORE_SCHEMA,
        ["source", "entity_key"],
        week="right(entity_key, 10)",
    )


def train_on_history(
    profiles_df: DataFrame,
    sources: Sequence[str],
    first_new_week: date,
    models: ModelStore,
    settings: Settings = Settings(),
) -> None:
    """Fit and save each source's detector on the stored profile rows before ``first_new_week``."""
    history_df = profiles_df.filter(F.col("week_start") < first_new_week)
    models.save(
        fit_detectors(prepare_features(history_df, sources, settings.shuffle), settings)
    )


def load_or_train_models(
    logs: Mapping[str, DataFrame],
    first_new_week: date,
    folder: str,
    settings: Settings = Settings(),
) -> ModelStore:
    """Return the model store in the state ``folder``, training on the weeks before ``first_new_week`` if it is empty."""
    models = ModelStore(session_of(logs), join_path(folder, "models"))
    if not models.versions():
        profiles_df = materialize_log_profiles(logs, settings.words)
        train_on_history(
            profiles_df, complete_sources(logs), first_new_week, models, settings
        )
    return models


def _plan_full_load(log_df: DataFrame, store_name: str) -> _LogIncrement:
    ((row_count, high_watermark),) = log_df.agg(
        F.count("*"), F.max(_file_modification_time(log_df))
    ).collect()
    return _LogIncrement(store_name, row_count, None, high_watermark)


def _plan_incremental_load(
    log_df: DataFrame, previous: _LogIncrement
) -> _LogIncrement | None:
    """Plan a load of the files written since ``previous``.

    Returns None if there is no watermark, or if the older files' row count (from Parquet footers) has changed.
    """
    if previous.until is None:
        return None
    increment = previous._replace(after=previous.until, until=None)
    ((row_count, high_watermark),) = (
        increment.rows_of(log_df)
        .agg(F.count("*"), F.max(_file_modification_time(log_df)))
        .collect()
    )
    if previous._replace(after=None).rows_of(log_df).count() != previous.log_rows:
        return None
    return increment._replace(
        log_rows=previous.log_rows + row_count, until=high_watermark or previous.until
    )


def _plan_next_batch(
    logs: Mapping[str, DataFrame], last_batch: Mapping[str, _LogIncrement]
) -> dict[str, _LogIncrement]:
    spark = session_of(logs)
    if last_batch.keys() == logs.keys():
        increments = for_each(
            spark,
            logs,
            lambda log_name: _plan_incremental_load(
                logs[log_name], last_batch[log_name]
            ),
        )
        if all(increments.values()):
            return increments
    store_name = f"profiles-{uuid.uuid4().hex}"
    return for_each(
        spark, logs, lambda log_name: _plan_full_load(logs[log_name], store_name)
    )


def score_new_weeks(
    logs: Mapping[str, DataFrame],
    first_new_week: date,
    folder: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Update the score table in ``folder`` from ``logs``, training first if the folder has no models.

    Logs that are not file-backed, or that changed other than by appending files, trigger a full reload from
    ``first_new_week`` on, which deletes the scores of user-weeks no longer present. Saving a newer model version
    causes all stored profiles to be rescored.
    """
    if not complete_sources(logs):
        raise LogSchemaError(f"No source has all of its logs among {sorted(logs)}.")
    logs = {
        log_name: logs[log_name]
        for source in complete_sources(logs)
        for log_name in SOURCE_LOGS[source]
    }
    spark = session_of(logs)
    models = load_or_train_models(logs, first_new_week, folder, settings)
    score_table = open_score_table(spark, join_path(folder, "scores"))
    journal = BatchTable(spark, join_path(folder, "deliveries"), _LOG_INCREMENT_SCHEMA)
    model_version = models.versions()[-1]

    def apply_batch(batch_id: str, batch: Mapping[str, _LogIncrement]) -> None:
        if f"{batch_id}.{model_version}" in score_table.labels():
            return
        store = ProfileStore(
            spark, join_path(folder, next(iter(batch.values())).store), settings.words
        )
        store.apply(
            batch_id,
            events_since(
                {
                    log_name: batch[log_name].rows_of(logs[log_name])
                    for log_name in logs
                },
                first_new_week,
            ),
        )
        models_unchanged = all(
            label.endswith(f".{model_version}") for label in score_table.labels()[-1:]
        )
        profiles = split_by_source(
            store.touched_by(batch_id) if models_unchanged else store.read()
        )
        is_full_reload = score_table.labels() and all(
            increment.after is None for increment in batch.values()
        )
        (score_table.replace if is_full_reload else score_table.upsert)(
            score_profiles(profiles, models.load()), f"{batch_id}.{model_version}"
        )

    batch_ids = journal.labels()
    last_batch = {
        log_name: _LogIncrement(*fields)
        for log_name, *fields in journal.read(batch_ids[-1:]).collect()
    }
    if last_batch.keys() == logs.keys():
        apply_batch(batch_ids[-1], last_batch)
    batch = _plan_next_batch(logs, last_batch)
    batch_id = str(len(batch_ids))
    if any(
        increment.after is None or increment.after < increment.until
        for increment in batch.values()
    ):
        journal.append(
            small_table(
                spark,
                [(log_name, *increment) for log_name, increment in batch.items()],
                _LOG_INCREMENT_SCHEMA,
            ),
            batch_id,
        )
        apply_batch(batch_id, batch)
    return score_table.read()
