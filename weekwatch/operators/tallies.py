"""Per-event metrics and their aggregation by user-week.

A *metric* is aggregated as either a sum or a distinct count. Metrics can be merged in any order
and in any number of steps, so the batch, incremental and streaming jobs all share them.

Sums are partially aggregated before the shuffle, and distinct values are shuffled by user, week and
value, so a skewed account with a large share of a log is distributed across all tasks.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import AUTH_DAY_HOURS, OFFICE_HOURS, USER_WEEK_KEYS, Vocabulary
from weekwatch.functions.literals import sql_list
from weekwatch.functions.text import body_length, keyword_hit
from weekwatch.functions.times import is_off_hours, week_start
from weekwatch.session import union_all
from weekwatch.sources.events import to_log_events, with_user_week

# Metrics aggregated as distinct counts; all others are summed.
DISTINCT_COUNT_COLUMNS = ("pcs", "src_hosts", "dst_hosts")


def _count(condition: str) -> Column:
    return F.expr(f"IF({condition}, 1, 0)")


def _is_missing_sql(field: str) -> str:
    return f"array_contains(missing_fields, '{field}')"


def _logon_metrics(words: Vocabulary) -> dict[str, Column]:
    return {
        "logon_rows": F.lit(1),
        "logons": _count(
            f"{_is_missing_sql('activity')} OR lower(activity) IN {sql_list(words.logon)}"
        ),
        "logoffs": _count(f"lower(activity) IN {sql_list(words.logoff)}"),
        "pcs": F.expr("pc"),
        "unnamed_pcs": _count(_is_missing_sql("pc")),
        "offhour_logons": is_off_hours(OFFICE_HOURS).cast("int"),
    }


def _file_metrics(words: Vocabulary) -> dict[str, Column]:
    is_operation = f"{_is_missing_sql('operation')} OR activity IS NOT NULL"
    return {
        "file_ops": _count(is_operation),
        "file_writes": _count(f"lower(activity) IN {sql_list(words.write)}"),
        "bytes_total": F.expr(
            f"IF({_is_missing_sql('bytes')}, bigint({is_operation}), bytes)"
        ),
    }


def _device_metrics(words: Vocabulary) -> dict[str, Column]:
    return {
        "usb_events": _count(f"{_is_missing_sql('action')} OR activity IS NOT NULL"),
        "usb_mounts": _count(f"lower(activity) IN {sql_list(words.mount)}"),
    }


def _auth_metrics(_: Vocabulary) -> dict[str, Column]:
    return {
        "auth_events": _count("success IS NOT NULL"),
        "auth_success": F.expr("success"),
        "src_hosts": F.expr("src_host"),
        "unnamed_src_hosts": _count(_is_missing_sql("src_host")),
        "dst_hosts": F.expr("dst_host"),
        "unnamed_dst_hosts": _count(_is_missing_sql("dst_host")),
        "night_auth": is_off_hours(AUTH_DAY_HOURS).cast("int"),
    }


def _mail_metrics(words: Vocabulary) -> dict[str, Column]:
    return {
        "messages": F.lit(1),
        "emails": _count(f"{_is_missing_sql('subject')} OR subject IS NOT NULL"),
        "body_chars": body_length(),
        "kw_hits": keyword_hit(words.keywords),
    }


_METRIC_BUILDERS = {
    "logon": _logon_metrics,
    "file": _file_metrics,
    "device": _device_metrics,
    "auth": _auth_metrics,
    "mail": _mail_metrics,
}


def all_metric_names() -> list[str]:
    """Return the metric names for all five logs."""
    return [
        name
        for build_metrics in _METRIC_BUILDERS.values()
        for name in build_metrics(Vocabulary())
    ]


def compute_event_metrics(
    events_df: DataFrame,
    log_names: Sequence[str],
    words: Vocabulary = Vocabulary(),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each event's metrics, keyed by user-week. All events must belong to the logs in ``log_names``."""
    metrics = {
        name: (
            metric
            if len(log_names) == 1
            else F.when(F.expr(f"log_name = '{log_name}'"), metric)
        )
        for log_name in log_names
        for name, metric in _METRIC_BUILDERS[log_name](words).items()
    }
    return with_user_week(events_df, metrics).selectExpr(
        *USER_WEEK_KEYS, *extra_cols, *metrics
    )


def compute_log_metrics(
    logs: Mapping[str, DataFrame], words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Convert each log table to events, apply ``compute_event_metrics`` and union the results."""
    return union_all(
        compute_event_metrics(to_log_events(df, name), [name], words)
        for name, df in logs.items()
    )


def compute_log_metrics_with_counts(
    logs: Mapping[str, DataFrame], words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Compute the same metrics as ``compute_log_metrics``, plus a ``<log>_records`` row counter.

    Rows without a user or timestamp are retained with a null key.
    """

    def compute_for_log(name: str) -> DataFrame:
        metrics = _METRIC_BUILDERS[name](words) | {
            f"{name}_records": F.lit(1),
            "week_start": week_start(),
        }
        return (
            to_log_events(logs[name], name)
            .withColumns(metrics)
            .selectExpr("user_name", *metrics)
        )

    return union_all(map(compute_for_log, logs))


def split_metric_columns(metrics_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the metric column names as (sum columns, distinct-count columns)."""
    columns = [column for column in metrics_df.columns if column not in USER_WEEK_KEYS]
    return [c for c in columns if c not in DISTINCT_COUNT_COLUMNS], [
        c for c in columns if c in DISTINCT_COUNT_COLUMNS
    ]


def sum_by_key(
    df: DataFrame, keys: Sequence[str], sum_cols: Iterable[str]
) -> DataFrame:
    """Group by ``keys`` and sum each of ``sum_cols``, preserving the column names."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in sum_cols)
    )


def unpivot_distinct_columns(
    df: DataFrame, keys: Sequence[str], distinct_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``distinct_cols`` into ``keys``, ``tally`` (the metric) and ``name`` (its value), dropping nulls."""
    pairs = ", ".join(f"'{column}', {column}" for column in distinct_cols)
    non_null_df = df.filter(
        " OR ".join(f"{column} IS NOT NULL" for column in distinct_cols)
    )
    return non_null_df.selectExpr(
        *keys, f"stack({len(distinct_cols)}, {pairs}) AS (tally, name)"
    ).filter("name IS NOT NULL")


def to_distinct_count_increments(
    first_seen_df: DataFrame, keys: Sequence[str], distinct_cols: Sequence[str]
) -> DataFrame:
    """Convert each first-seen value to an increment of one, so distinct counts can be maintained as running sums."""
    return first_seen_df.selectExpr(
        *keys, *(f"int(tally = '{column}') AS {column}" for column in distinct_cols)
    )


def aggregate_weekly_totals(metrics_df: DataFrame) -> DataFrame:
    """Aggregate the metrics into sums and distinct counts per user-week."""
    sum_cols, distinct_cols = split_metric_columns(metrics_df)
    return metrics_df.groupBy(*USER_WEEK_KEYS).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in sum_cols),
        *(F.expr(f"count(DISTINCT {column}) AS {column}") for column in distinct_cols),
    )
