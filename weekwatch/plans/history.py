"""Versioned history of fused, tagged decisions, showing when late-arriving rows raised or withdrew an alert."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.catalog import ALL_FEATURES, SOURCES, feature_type
from weekwatch.models.detector import ModelStore, score_profiles
from weekwatch.operators.fusion import fuse
from weekwatch.operators.profiles import split_by_source
from weekwatch.operators.rules import with_indicators, with_tags
from weekwatch.plans.profile_store import ProfileStore
from weekwatch.plans.settings import Settings
from weekwatch.sources.events import events_since
from weekwatch.storage.files import join_path
from weekwatch.storage.weekly import WeeklyTable
from weekwatch.storage.workspace import materialize

_SCHEMA = ", ".join(
    [
        "entity_key string, version int, delivery_week date, replaced_week date",
        *(f"{source}_ae_flag int, {source}_ae_err double" for source in SOURCES),
        "fused_flag int, tags array<string>, alert_change string, week_start date",
        f"state struct<{', '.join(f'{name}: {feature_type(name)}' for name in ALL_FEATURES)}>",
    ]
)
_ALERT_CHANGE = """CASE fused_flag - coalesce(previous.fused_flag, 0)
                   WHEN 1 THEN 'raised' WHEN -1 THEN 'withdrawn' ELSE 'none' END"""


class DecisionHistory:
    """SCD Type 2 table in ``folder`` for user-weeks from ``first_new_week`` on, scored with the saved ``models``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: ModelStore,
        first_new_week: date,
        settings: Settings = Settings(),
    ):
        self._profiles = ProfileStore(spark, folder, settings.words)
        self._versions = WeeklyTable(
            spark,
            join_path(folder, "versions"),
            _SCHEMA,
            ["entity_key", "version"],
            "week_start",
        )
        self._detectors = models.load()
        self._first_new_week = first_new_week
        self._rules = settings.rules

    def apply(self, delivery_week: date, logs: Mapping[str, DataFrame]) -> bool:
        """Insert a version for each user-week whose features the batch changes, and close the previous version.

        Both happen in a single upsert, so an interrupted batch is safe to retry. It must be retried before any
        later batch. Returns False if the batch was already applied.
        """
        batch_id = delivery_week.isoformat()
        applied_ids = self._versions.labels()
        if batch_id in applied_ids:
            return False
        if incomplete_ids := set(self._profiles.applied_deliveries()) - {
            batch_id,
            *applied_ids,
        }:
            raise ValueError(
                f"The delivery of {min(incomplete_ids)} was cut short; apply it again first."
            )
        self._profiles.apply(batch_id, events_since(logs, self._first_new_week))
        changed_df = self._changed_states(batch_id)
        expired_df = changed_df.filter("previous IS NOT NULL").select("previous.*")
        expired_df = expired_df.withColumn("replaced_week", F.lit(delivery_week))
        return self._versions.upsert(
            self._decide(changed_df, delivery_week).unionByName(expired_df), batch_id
        )

    def read(self) -> DataFrame:
        """Return all decision versions. ``replaced_week`` is null for current versions."""
        return self._versions.read().drop("week_start", "state")

    def _changed_states(self, batch_id: str) -> DataFrame:
        states_df = self._profiles.touched_by(batch_id).withColumn(
            "state", F.struct(*ALL_FEATURES)
        )
        current_df = self._versions.read(self._versions.weeks_of(states_df)).filter(
            "replaced_week IS NULL"
        )
        joined_df = states_df.join(
            current_df.select("entity_key", F.struct("*").alias("previous")),
            "entity_key",
            "left",
        )
        return materialize(
            joined_df.filter("state IS DISTINCT FROM previous.state"), "changed-states"
        )

    def _decide(self, changed_df: DataFrame, delivery_week: date) -> DataFrame:
        scores_df = score_profiles(
            split_by_source(changed_df), self._detectors
        ).withColumn("iso", F.lit(0.0))
        tagged_df = with_tags(
            with_indicators(
                changed_df.join(fuse(scores_df), "entity_key"), self._rules
            ),
            self._rules,
        )
        return tagged_df.withColumns(
            {
                "version": F.expr("coalesce(previous.version, 0) + 1"),
                "delivery_week": F.lit(delivery_week),
                "replaced_week": F.expr("date(NULL)"),
                "alert_change": F.expr(_ALERT_CHANGE),
            }
        ).select(self._versions.columns)
