"""Event sequence analysis: logon sessions, mounts, failed attempts and first-seen hosts.

Events are aggregated per key and timestamp before sorting, which collapses duplicates and repeated
timestamps from clock resets. They are then paired using ``with_nearest_value``, never a time range join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.catalog import OFFICE_HOURS, USER_WEEK_KEYS, Vocabulary
from weekwatch.functions.text import is_one_of
from weekwatch.functions.times import is_off_hours
from weekwatch.operators.ordering import with_nearest_value
from weekwatch.session import union_all
from weekwatch.sources.events import with_user_week

_SESSION_KEYS = ["user_name", "pc"]


def _filter_workstation_events(
    events: DataFrame, activities: tuple[str, ...]
) -> DataFrame:
    valid_events = events.filter(
        "user_name IS NOT NULL AND pc IS NOT NULL AND event_time IS NOT NULL"
    )
    return valid_events.filter(is_one_of("activity", activities))


def logon_sessions(logons: DataFrame, words: Vocabulary = Vocabulary()) -> DataFrame:
    """Return one session per logon, with an end time only if the user's next event on that PC is a logoff."""
    is_logoff = is_one_of("activity", words.logoff).alias("is_logoff")
    events = _filter_workstation_events(logons, words.logon + words.logoff).select(
        *_SESSION_KEYS, "event_time", is_logoff
    )
    sort_keys = ["event_time", "is_logoff"]
    return (
        with_nearest_value(
            events,
            lambda df: df.distinct(),
            _SESSION_KEYS,
            sort_keys,
            F.struct(*sort_keys),
            later=True,
        )
        .filter("NOT is_logoff")
        .select(
            *_SESSION_KEYS,
            F.expr("event_time AS logon_time"),
            F.expr("IF(nearest.is_logoff, nearest.event_time, NULL) AS logoff_time"),
            F.expr("bigint(logoff_time - event_time) AS seconds"),
            is_off_hours(OFFICE_HOURS).alias("off_hours"),
        )
    )


def writes_while_mounted(
    devices: DataFrame,
    files: DataFrame,
    max_mount_hours: int = 12,
    words: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Aggregate file writes per mount until the next mount or unmount, capped at ``max_mount_hours``."""
    mount_changes = _filter_workstation_events(
        devices, words.mount + words.unmount
    ).select(
        *_SESSION_KEYS, "event_time", is_one_of("activity", words.mount).alias("mounts")
    )
    writes = _filter_workstation_events(files, words.write).selectExpr(
        *_SESSION_KEYS, "event_time", "1 AS writes", "bytes"
    )

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SESSION_KEYS, "event_time").agg(
            F.expr("max(mounts) AS mounts"),
            F.expr("count(writes) AS writes"),
            F.expr("sum(bytes) AS bytes"),
        )

    # Each timestamp belongs to the interval that started at the latest mount or unmount. A timestamp with
    # its own mount or unmount starts a new interval and also ends the previous one.
    change_time = F.expr("nvl2(mounts, event_time, NULL)")
    interval_rows_sql = """stack(2,
        nvl2(mounts, event_time, nearest), mounts, NULL, writes, bytes,
        nvl2(mounts, nearest, NULL), false, event_time, 0L, 0L
    ) AS (mount_time, mounts, ended_at, writes, bytes)"""
    cutoff_sql = f"mount_time + INTERVAL {max_mount_hours} HOURS"
    return (
        with_nearest_value(
            union_all([mount_changes, writes]),
            aggregate_by_timestamp,
            _SESSION_KEYS,
            ["event_time"],
            change_time,
            later=False,
        )
        .selectExpr(*_SESSION_KEYS, "event_time", interval_rows_sql)
        .filter(f"event_time < {cutoff_sql}")
        .groupBy(*_SESSION_KEYS, "mount_time")
        .agg(
            F.expr("bool_or(mounts) AS is_mount"),
            F.expr(f"coalesce(min(ended_at), {cutoff_sql}) AS end_time"),
            F.expr("sum(writes) AS writes"),
            F.expr("coalesce(sum(bytes), 0) AS bytes_written"),
        )
        .filter("is_mount")
        .drop("is_mount")
    )


def failures_before_success(auth_events: DataFrame, min_failures: int = 6) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failed attempts followed by a success for the same user."""
    sort_keys = ["event_time", "success"]
    valid_events = auth_events.filter(
        "user_name IS NOT NULL AND event_time IS NOT NULL AND success IS NOT NULL"
    )
    events = valid_events.selectExpr(
        "user_name", *sort_keys, "IF(success = 0, src_host, NULL) AS src_host"
    )

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns).count()

    success_time = F.expr("IF(success = 1, event_time, NULL)")
    return (
        with_nearest_value(
            events,
            deduplicate_with_counts,
            ["user_name"],
            sort_keys,
            success_time,
            later=True,
        )
        .filter("success = 0 AND nearest IS NOT NULL")
        .groupBy("user_name", F.col("nearest").alias("success_time"))
        .agg(
            F.sum("count").alias("failures"),
            F.min("event_time").alias("first_failure"),
            F.count_distinct("src_host").alias("source_hosts"),
        )
        .filter(F.col("failures") >= min_failures)
    )


def first_seen_hosts(auth_events: DataFrame) -> DataFrame:
    """Count distinct destination hosts per user-week: attempted, new to the user, and cumulative."""
    weekly_hosts = (
        with_user_week(auth_events)
        .filter("dst_host IS NOT NULL")
        .select(*USER_WEEK_KEYS, "dst_host")
        .distinct()
    )
    first_week = F.min("week_start").over(Window.partitionBy("user_name", "dst_host"))
    return (
        weekly_hosts.withColumn("is_new", F.col("week_start") == first_week)
        .groupBy(*USER_WEEK_KEYS)
        .agg(F.count("*").alias("hosts"), F.count_if("is_new").alias("new_hosts"))
        .withColumn(
            "known_hosts",
            F.sum("new_hosts").over(
                Window.partitionBy("user_name").orderBy("week_start")
            ),
        )
    )
