"""Data quality reports and a searchable event timeline for the collected logs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import AUTH_DAY_HOURS, OFFICE_HOURS, SUCCESS_STATUSES, Vocabulary
from weekwatch.functions.literals import typed_literal
from weekwatch.functions.text import normalize_name, sender_user
from weekwatch.functions.times import entity_key, is_off_hours, week_start
from weekwatch.session import union_all
from weekwatch.sources.events import to_log_events, with_user_week

# Log name -> (host column, detail column, normal hours).
_TIMELINE_SPECS = {
    "logon": ("pc", "activity", OFFICE_HOURS),
    "file": ("pc", "activity", None),
    "device": ("pc", "activity", None),
    "auth": ("dst_host", "status", AUTH_DAY_HOURS),
    "mail": (None, "subject", None),
}


def event_timeline(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union all log events that have a user and a timestamp into one table keyed by user-week."""

    def build_timeline(log_name: str, log_df: DataFrame) -> DataFrame:
        host_column, detail_column, normal_hours = _TIMELINE_SPECS[log_name]
        events = with_user_week(
            to_log_events(log_df, log_name, ["event_id", host_column or detail_column])
        )
        return events.select(
            "log_name",
            "event_id",
            "user_name",
            "event_time",
            "week_start",
            entity_key().alias("entity_key"),
            F.expr(f"string({host_column or 'NULL'}) AS host"),
            F.col(detail_column).alias("detail"),
            (
                is_off_hours(normal_hours) if normal_hours else F.expr("boolean(NULL)")
            ).alias("off_hours"),
        )

    return union_all(build_timeline(name, log_df) for name, log_df in logs.items())


def _fingerprint(column: str, data_type: str) -> str:
    """Return SQL for a compact comparison key. Long strings become digests that cannot collide with short ones."""
    if data_type != "string":
        return f"`{column}`"
    return f"IF(octet_length(`{column}`) > 64, concat('#', sha2(`{column}`, 256)), `{column}`)"


def log_quality_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each log's unusable rows, duplicates and late arrivals (received after their week ended)."""

    def build_report(log_name: str, log_df: DataFrame) -> DataFrame:
        compared_fields = [
            (column, data_type)
            for column, data_type in log_df.dtypes
            if column != "received_at"
        ]
        fingerprints = {
            f"content_{i}": F.expr(_fingerprint(*field))
            for i, field in enumerate(compared_fields)
        }
        events = to_log_events(
            log_df.withColumns(fingerprints), log_name, ["received_at", *fingerprints]
        )
        is_late = week_start("received_at") > week_start()
        is_usable = "user_name IS NOT NULL AND event_time IS NOT NULL"
        return (
            events.groupBy("user_name", "event_time", *fingerprints)
            .agg(F.count("*").alias("copies"), F.count_if(is_late).alias("late_copies"))
            .selectExpr(
                f"'{log_name}' AS log_name",
                "coalesce(sum(copies), 0) AS total_rows",
                "coalesce(sum(copies) FILTER (WHERE event_time IS NULL), 0) AS no_time",
                "coalesce(sum(copies) FILTER (WHERE event_time IS NOT NULL AND user_name IS NULL), 0) AS no_user",
                f"coalesce(sum(copies) FILTER (WHERE {is_usable}), 0) AS usable_rows",
                "coalesce(sum(copies - 1), 0) AS repeated_rows",
                f"coalesce(sum(late_copies) FILTER (WHERE {is_usable}), 0) AS late_rows",
                f"min(event_time) FILTER (WHERE {is_usable}) AS first_time",
                f"max(event_time) FILTER (WHERE {is_usable}) AS last_time",
            )
        )

    return union_all(build_report(name, log_df) for name, log_df in logs.items())


def activity_vocabulary(
    logs: Mapping[str, DataFrame], words: Vocabulary = Vocabulary()
) -> DataFrame:
    """List each raw activity or status value with its row count and the feature it maps to, if any."""
    feature_maps = {
        "logon": dict.fromkeys(words.logon, "logons")
        | dict.fromkeys(words.logoff, "logoffs"),
        "file": dict.fromkeys(words.write, "file_writes"),
        "device": dict.fromkeys(words.mount, "usb_mounts"),
        "auth": dict.fromkeys(SUCCESS_STATUSES, "auth_success"),
    }
    raw_values = union_all(
        to_log_events(log_df, name).selectExpr(
            "log_name", f"{_TIMELINE_SPECS[name][1]} AS raw_value"
        )
        for name, log_df in logs.items()
        if name in feature_maps
    )
    log_feature_map = typed_literal(feature_maps, "map<string,map<string,string>>")[
        F.col("log_name")
    ]
    return (
        raw_values.filter("raw_value IS NOT NULL")
        .groupBy("log_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "counted_as", F.try_element_at(log_feature_map, F.lower("raw_value"))
        )
    )


def _user_name(log_name: str) -> Column:
    return sender_user() if log_name == "mail" else F.col("user_name")


def user_name_variants(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find user names with multiple spellings in the logs. Each spelling gets a separate profile."""
    user_names = union_all(
        log_df.select(F.lit(name).alias("log_name"), _user_name(name).alias("spelling"))
        for name, log_df in logs.items()
    )
    spellings = (
        user_names.filter("spelling IS NOT NULL")
        .groupBy("spelling")
        .agg(
            F.count("*").alias("row_count"),
            *(F.expr(f"bool_or(log_name = '{name}') AS in_{name}") for name in logs),
        )
    )
    log_names_sql = ", ".join(
        f"IF(bool_or(in_{name}), '{name}', NULL)" for name in sorted(logs)
    )
    return (
        spellings.groupBy(normalize_name("spelling").alias("folded_name"))
        .agg(
            F.expr("sort_array(collect_list(spelling)) AS spellings"),
            F.expr(f"array_compact(array({log_names_sql})) AS log_names"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(struct(-row_count, spelling)).spelling AS main_spelling"),
        )
        .filter("size(spellings) > 1")
    )
