"""Typed events: the canonical schema that every log is normalized to for the operators.

An event has ``log_name``, the columns of its log in ``catalog.LOGS``, and ``missing_fields``:
the optional fields absent from its source table or file. The profiles treat a missing field
differently from a null in an existing field. Batch and streaming DataFrames are handled the same way.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import EVENT_TYPES, LOGS, Log
from weekwatch.functions.literals import with_pushdown_barrier, sql_text
from weekwatch.functions.text import auth_outcome, sender_user, parse_bigint
from weekwatch.functions.times import parse_event_time, week_start

# Column names in the collector's tables, accepted in addition to the export headers.
_COLLECTOR_COLUMN_ALIASES = {
    "user_name": ("user_name",),
    "event_time": ("event_time", "date_text"),
}


class LogSchemaError(ValueError):
    """Raised when a log is missing its user column or its time column."""


def resolve_columns(log: Log, columns: Sequence[str]) -> dict[str, str]:
    """Map each field of ``log`` to its source column in ``columns``, omitting fields with no match."""
    column_map = {}
    for field, (primary_name, *aliases) in log.fields.items():
        candidates = (primary_name, *_COLLECTOR_COLUMN_ALIASES.get(field, ()), *aliases)
        if name := next((name for name in candidates if name in columns), None):
            column_map[field] = name
    if "event_time" not in column_map:
        raise LogSchemaError(
            f"The {log.name} log has no time column; it has {list(columns)}."
        )
    if column_map.keys().isdisjoint(log.user_fields):
        raise LogSchemaError(
            f"The {log.name} log has no user column; it has {list(columns)}."
        )
    return column_map


def to_log_events(
    df: DataFrame,
    log_name: str,
    keep: Sequence[str] = (),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert each log row to a typed event, passing through the extra columns named in ``keep``.

    Input that already has the event schema, such as upload records, is returned unchanged.
    """
    log = LOGS[log_name]
    columns = df.columns
    types = dict(df.dtypes)
    if types.get("missing_fields") == "array<string>":
        return df
    column_map = resolve_columns(log, columns)
    missing = sorted(
        names[0]
        for field, names in log.optional_fields.items()
        if field not in column_map
    )
    missing_fields = (
        f"CAST(array({', '.join(map(sql_text, missing))}) AS array<string>)"
    )

    # Reference columns by position, because Spark resolves names case-insensitively ('Date' vs. 'date').
    source_exprs = {
        field: f"c{columns.index(column_map[field])}" if field in column_map else "NULL"
        for field in log.fields
    }
    derived_cols = {}
    if "user_name" not in column_map:
        derived_cols["user_name"] = with_pushdown_barrier(
            sender_user(source_exprs["sender"])
        )
    if types[column_map["event_time"]] == "string":
        derived_cols["event_time"] = with_pushdown_barrier(
            parse_event_time(source_exprs["event_time"], time_formats)
        )
    if types.get(column_map.get("bytes")) == "string":
        derived_cols["bytes"] = parse_bigint(source_exprs["bytes"])
    if "success" in log.fields:
        success = (
            source_exprs["success"]
            if types.get(column_map.get("success")) == "string"
            else f"int({source_exprs['success']})"
        )
        derived_cols["success"] = auth_outcome(
            f"string({success})", f"string({source_exprs['status']})", missing_fields
        )

    typed_cols = {
        field: F.expr(f"CAST({column} AS {EVENT_TYPES[field]}) AS {field}")
        for field, column in source_exprs.items()
    }
    typed_cols |= {field: column.alias(field) for field, column in derived_cols.items()}
    return df.toDF(*(f"c{i}" for i in range(len(columns)))).select(
        F.expr(f"'{log_name}' AS log_name"),
        *typed_cols.values(),
        F.expr(f"{missing_fields} AS missing_fields"),
        *(
            F.expr(f"c{columns.index(name)} AS `{name}`")
            for name in keep
            if name not in source_exprs
        ),
    )


def events_since(
    logs: Mapping[str, DataFrame], first_week: date, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return each log's events for the weeks that start on or after ``first_week``."""
    first_monday = first_week + timedelta(days=-first_week.weekday() % 7)
    predicate = f"event_time >= TIMESTAMP_NTZ '{first_monday}'"
    return {
        name: to_log_events(df, name, keep).filter(predicate)
        for name, df in logs.items()
    }


def with_user_week(
    events_df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Drop events with a null user or event time, and add ``week_start`` and any ``extra_columns``."""
    valid_df = events_df.filter("user_name IS NOT NULL AND event_time IS NOT NULL")
    return valid_df.withColumns({"week_start": week_start(), **(extra_columns or {})})
