"""A persisted table of combined weekly profiles, updated incrementally with each batch.

Rates, means and distinct counts are not additive, so the table stores their underlying totals.
Rows with a ``tally`` and a ``name`` track the distinct hosts already counted for each user-week.
A batch merges its sums and newly seen values into the affected user-weeks in a single upsert,
without rereading earlier logs or the files of other weeks. The table is bucketed by its key, so
only the incoming batch is shuffled, never the stored data.
"""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.catalog import ALL_FEATURES, USER_WEEK_KEYS, Vocabulary
from weekwatch.functions.times import entity_key
from weekwatch.operators.profiles import combined_from_totals
from weekwatch.operators.tallies import (
    all_metric_names,
    to_distinct_count_increments,
    compute_log_metrics,
    unpivot_distinct_columns,
    sum_by_key,
    split_metric_columns,
)
from weekwatch.session import for_each, session_of, union_all
from weekwatch.storage.files import join_path, store
from weekwatch.storage.weekly import WeeklyTable
from weekwatch.storage.workspace import new_scratch_path, materialize

_KEYS = [*USER_WEEK_KEYS, "tally", "name"]
_KEY_SCHEMA = "user_name string, week_start date, tally string, name string"


class ProfileStore:
    """Incrementally updated profile table in ``folder``, initially empty."""

    def __init__(
        self, spark: SparkSession, folder: str, words: Vocabulary = Vocabulary()
    ):
        self._tallies = all_metric_names()
        schema = ", ".join(
            [_KEY_SCHEMA, *(f"{metric} bigint" for metric in self._tallies)]
        )
        self._spark = spark
        self._words = words
        self._table = WeeklyTable(
            spark,
            join_path(folder, "profiles"),
            schema,
            _KEYS,
            week="week_start",
            bucketed=True,
        )

    def applied_deliveries(self) -> list[str]:
        """Return the IDs of committed batches, in the order they were applied."""
        return self._table.labels()

    def apply(self, batch_id: str, logs: Mapping[str, DataFrame]) -> bool:
        """Merge a batch of one or more logs. Returns False if ``batch_id`` was already applied.

        The final upsert commits the batch, so an interrupted batch is safe to retry.
        """
        if batch_id in self.applied_deliveries():
            return False
        metrics = for_each(
            self._spark,
            logs,
            lambda log_name: compute_log_metrics(
                {log_name: logs[log_name]}, self._words
            ),
        )
        metrics = union_all(metrics.values())
        sum_cols, distinct_cols = split_metric_columns(metrics)
        batch_df = materialize(
            sum_by_key(metrics, [*USER_WEEK_KEYS, *distinct_cols], sum_cols), "delivery"
        )
        with self._table.in_buckets(self._table.weeks_of(batch_df)) as existing_df:
            values_df = (
                unpivot_distinct_columns(
                    batch_df, USER_WEEK_KEYS, distinct_cols
                ).distinct()
                if distinct_cols
                else existing_df.select(_KEYS).limit(0)
            )
            new_values_df = materialize(
                values_df.join(existing_df, _KEYS, "left_anti"), "first-sightings"
            )
            increment_dfs = [
                batch_df.drop(*distinct_cols),
                to_distinct_count_increments(
                    new_values_df, USER_WEEK_KEYS, distinct_cols
                ),
            ]
            delta_df = sum_by_key(
                union_all(increment_dfs), USER_WEEK_KEYS, [*sum_cols, *distinct_cols]
            ).selectExpr("*", "'' tally", "'' name")
            totals_df = self._grown(materialize(delta_df, "growth"), existing_df)
            return self._table.upsert(union_all([totals_df, new_values_df]), batch_id)

    def _grown(self, delta_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return updated totals for the user-weeks in ``delta_df``. A total is null until a batch supplies a value."""
        old_totals_df = existing_df.select(
            *_KEYS, F.struct(*self._tallies).alias("old")
        )
        total_exprs = (
            (
                f"coalesce({metric} + old.{metric}, {metric}, old.{metric}) AS {metric}"
                if metric in delta_df.columns
                else f"old.{metric}"
            )
            for metric in self._tallies
        )
        return delta_df.join(old_totals_df, _KEYS, "left").selectExpr(
            *_KEYS, *total_exprs
        )

    def read(self) -> DataFrame:
        """Return the combined profiles across all applied batches."""
        return _to_combined_profiles(self._table.read())

    def touched_by(self, batch_id: str) -> DataFrame:
        """Return the combined profiles of the user-weeks affected by an applied batch, as of that batch."""
        return _to_combined_profiles(self._table.upserted(batch_id))


def _to_combined_profiles(stored_df: DataFrame) -> DataFrame:
    combined_df = combined_from_totals(stored_df.filter("tally = ''"))
    return combined_df.select(
        *USER_WEEK_KEYS, entity_key().alias("entity_key"), *ALL_FEATURES
    )


def split_into_batches(
    logs: Mapping[str, DataFrame], period: str
) -> Iterator[tuple[date, dict[str, DataFrame]]]:
    """Yield ``(start date, logs)`` for each calendar 'week' or 'month' of ``received_at``, in chronological order.

    Each log is scanned once and written partitioned by batch, so a batch reads only its own files.
    """
    spark = session_of(logs)
    period_start = F.expr(f"trunc(date(received_at), '{period}')")

    def write_partitioned(log_name: str) -> DataFrame:
        return store(
            logs[log_name].withColumn("delivery", period_start),
            new_scratch_path(spark, "deliveries"),
            ["delivery"],
        )

    partitioned_logs = for_each(spark, logs, write_partitioned)
    for (start_date,) in sorted(
        union_all(df.select("delivery") for df in partitioned_logs.values())
        .distinct()
        .collect()
    ):
        yield start_date, {
            log_name: df.filter(F.col("delivery") == start_date).drop("delivery")
            for log_name, df in partitioned_logs.items()
        }


def split_into_monthly_batches(
    logs: Mapping[str, DataFrame],
) -> Iterator[tuple[str, dict[str, DataFrame]]]:
    """Split the logs by month with ``split_into_batches``, using YYYY-MM as the batch ID."""
    return (
        (f"{start_date:%Y-%m}", batch_logs)
        for start_date, batch_logs in split_into_batches(logs, "month")
    )
