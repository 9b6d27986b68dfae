"""Parse uploaded CSV files and ZIP bundles into typed events.

uploads -> files (unpacked and routed) -> validated headers -> entries (one per file and per record).
Each file is parsed using its own header. Apart from unpacking, every step is a column expression.
"""

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import EVENT_TYPES, LOGS
from weekwatch.functions.csv_text import field_value, numbered_headers
from weekwatch.functions.literals import typed_literal, with_pushdown_barrier, sql_list
from weekwatch.functions.text import auth_outcome, sender_user, parse_bigint
from weekwatch.functions.times import parse_event_time
from weekwatch.operators.joins import hot_keys_from_counts, skew_safe_join
from weekwatch.session import shuffle_partitions, union_all
from weekwatch.sources.bundles import CHUNK_BYTES, FileNamePredicate, is_log, unpack
from weekwatch.sources.folders import read_parts
from weekwatch.sources.records import (
    PARSE_ERROR_SQL,
    PARSE_ERRORS,
    FILE_KEY,
    explode_file_lines,
    with_headers,
)
from weekwatch.sources.time_forms import elect_time_forms, in_elected_form

# A log's fields are decoded by their index in the catalog, where the user is first and the timestamp second.
# Decoding every event column by name would make the generated code too long for the JVM to compile.
_FIELD_INDEXES = {
    name: {column: index for index, column in enumerate(log.fields)}
    for name, log in LOGS.items()
}
_MAX_FIELDS = max(map(len, _FIELD_INDEXES.values()))
_FILE_COLUMNS = ["kind", "upload_id", "file_name", "log_name"]

WELL_FORMED = (
    f"is_record AND (problem IS NULL OR problem NOT IN {sql_list(PARSE_ERRORS)})"
)


class Uploads(NamedTuple):
    """The upload sources, each of which is optional.

    ``loose`` has upload_id, file_name and csv_text; ``bundles`` has upload_id, file_name and payload.
    ``linked`` references files in a folder, as returned by ``folders.scan_files``.
    """

    loose: DataFrame | None = None
    bundles: DataFrame | None = None
    linked: DataFrame | None = None


def infer_log_name(file_name: str = "file_name") -> Column:
    """Infer the log name from the file name's suffix, ignoring case. Return null if no log matches."""
    cases = (
        f"WHEN endswith(lower({file_name}), '{log.file_suffix}') THEN '{log.name}'"
        for log in LOGS.values()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def unpack_uploads(
    uploads: Uploads,
    log_names: Collection[str] | None = None,
    piece_bytes: int = CHUNK_BYTES,
    parsed: FileNamePredicate = is_log,
) -> DataFrame:
    """Union standalone files and bundle members in the ``bundles.unpack`` schema, adding ``log_name``.

    With ``log_names`` only the files of those logs are returned. Each table is scanned and unpacked once, and
    the chunks are repartitioned, because parsing them is far more expensive than shuffling them.
    """
    inline_dfs, file_dfs = [], []
    if uploads.loose is not None:
        csv_df = (
            uploads.loose
            if log_names is None
            else uploads.loose.filter(infer_log_name().isin(*log_names))
        )
        inline_dfs.append(
            csv_df.selectExpr(
                "'csv' AS kind", "upload_id", "file_name", "binary(csv_text) AS content"
            )
        )
    if uploads.bundles is not None:
        inline_dfs.append(
            uploads.bundles.selectExpr(
                "'zip' AS kind", "upload_id", "file_name", "payload AS content"
            )
        )
    if inline_dfs:
        chunks = unpack(union_all(inline_dfs), log_names, piece_bytes, parsed)
        # Set the partition count explicitly, or Spark would coalesce highly compressible chunks into one partition.
        file_dfs.append(
            chunks.repartition(
                shuffle_partitions(chunks.sparkSession), "upload_id", "member", "piece"
            )
        )
    if uploads.linked is not None:
        file_dfs.append(read_parts(uploads.linked, log_names, piece_bytes))
    return union_all(file_dfs).withColumn(
        "log_name", infer_log_name("IF(defect = 'damaged', NULL, file_name)")
    )


def _field_lookup_sql(column: str, array_sql: str) -> str:
    """Build SQL that selects the element of ``array_sql`` holding ``column`` for the row's log."""
    cases = (
        f"WHEN '{name}' THEN get({array_sql}, {indexes[column]})"
        for name, indexes in _FIELD_INDEXES.items()
        if column in indexes
    )
    return f"CASE log_name {' '.join(cases)} END"


def check_headers(files: DataFrame) -> DataFrame:
    """Validate each file's header against its log's fields and record the result in ``verdict``.

    Adds ``user_column``, ``time_column``, ``missing_fields``, the header's ``width``, the ``positions`` of the
    log's fields in it, and ``other_headers``: the ``numbered_headers``, null at those positions. ``verdict`` is the
    first match among 'damaged', 'unrouted', 'not_utf8' or 'record_too_long', 'no_time', 'no_user' and 'accepted'.
    """
    field_specs = {
        name: [
            {"names": aliases, "optional": column in log.optional_fields}
            for column, aliases in log.fields.items()
        ]
        for name, log in LOGS.items()
    }
    fields_by_log = typed_literal(
        field_specs, "map<string,array<struct<names:array<string>,optional:boolean>>>"
    )
    return (
        with_headers(files)
        .withColumns(
            {
                "wanted": F.try_element_at(fields_by_log, "log_name"),
                "numbered": numbered_headers("headers"),
            }
        )
        .withColumn(
            "chosen",
            F.expr("transform(wanted, w -> get(array_intersect(w.names, headers), 0))"),
        )
        .selectExpr(
            *_FILE_COLUMNS,
            "member",
            "piece",
            "text",
            "header_line",
            "size(headers) AS width",
            "transform(chosen, name -> int(array_position(headers, name)) - 1) AS positions",
            "transform(numbered, (header, n) -> IF(array_contains(positions, n), NULL, header)) AS other_headers",
            f"coalesce(chosen[0], {_field_lookup_sql('sender', 'chosen')}) AS user_column",
            "chosen[1] AS time_column",
            """sort_array(transform(
                   filter(wanted, (w, slot) -> w.optional AND chosen[slot] IS NULL), w -> w.names[0]
               )) AS missing_fields""",
            """CASE WHEN defect = 'damaged' THEN defect
                    WHEN log_name IS NULL THEN 'unrouted'
                    WHEN defect IS NOT NULL THEN defect
                    WHEN time_column IS NULL THEN 'no_time'
                    WHEN user_column IS NULL THEN 'no_user'
                    ELSE 'accepted' END AS verdict""",
        )
    )


def parse_upload_lines(files: DataFrame) -> DataFrame:
    """Return one row per file header and per record of an accepted file. See ``records.explode_file_lines``."""
    layout_columns = [
        "member",
        "verdict",
        "width",
        "positions",
        "missing_fields",
        "other_headers",
    ]
    return explode_file_lines(
        check_headers(files), "verdict = 'accepted'", [*_FILE_COLUMNS, *layout_columns]
    )


def _field_text_at(slot: int) -> Column:
    return field_value(f"get(fields, get(positions, {slot}))")


def infer_file_time_formats(lines: DataFrame) -> DataFrame:
    """Infer the timestamp format of each accepted file from ``parse_upload_lines``, using ``elect_time_forms``.

    Mail is excluded, since each sender's mail client uses its own date format.
    """
    eligible = lines.filter("verdict = 'accepted' AND log_name != 'mail'").withColumn(
        "time_text", _field_text_at(1)
    )
    return elect_time_forms(eligible, [*FILE_KEY, "file_name", "log_name"], "time_text")


def lines_to_entries(
    lines: DataFrame, event_time: Column, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert ``parse_upload_lines`` output to the entries described in ``parse_upload_entries``.

    ``event_time`` is an expression over ``time_text``. ``extra_columns`` are passed through.
    """
    field_sql = {column: _field_lookup_sql(column, "texts") for column in EVENT_TYPES}
    outcome = auth_outcome(field_sql["success"], field_sql["status"], "missing_fields")
    typed_columns = {column: F.expr(sql) for column, sql in field_sql.items()} | {
        "user_name": F.when(
            F.expr("positions[0] IS NULL"), sender_user(field_sql["sender"])
        ).otherwise(F.expr("texts[0]")),
        "event_time": with_pushdown_barrier(event_time),
        "bytes": parse_bigint(field_sql["bytes"]),
        "success": F.when(F.expr("log_name = 'auth'"), outcome),
    }
    field_values = F.when(
        F.col("is_record"), F.array(*map(_field_text_at, range(_MAX_FIELDS)))
    )
    return (
        lines.withColumn("texts", with_pushdown_barrier(field_values))
        .withColumn("time_text", F.expr("texts[1]"))
        .withColumns(typed_columns)
        .selectExpr(
            *_FILE_COLUMNS,
            "is_record",
            f"""CASE WHEN verdict IN ('no_time', 'no_user') THEN concat(verdict, '_column')
                     WHEN NOT is_record THEN nullif(verdict, 'accepted')
                     ELSE coalesce({PARSE_ERROR_SQL}, nvl2(event_time, nvl2(user_name, NULL, 'no_user'), 'no_time'))
                END AS problem""",
            "IF(problem IS NULL, NULL, line) AS line",
            *EVENT_TYPES,
            "missing_fields",
            *extra_columns,
        )
    )


def lines_to_entries_with_formats(
    lines: DataFrame,
    inferred_formats: DataFrame,
    time_formats: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Run ``lines_to_entries`` using materialized ``infer_file_time_formats`` output, and add ``time_ambiguous``."""
    format_lookup = inferred_formats.selectExpr(
        *FILE_KEY, "time_form", "ambiguous AS time_ambiguous"
    )
    counts = inferred_formats.withColumnRenamed("records", "count")
    joined = skew_safe_join(
        lines,
        format_lookup,
        FILE_KEY,
        "left",
        lambda _, keys: hot_keys_from_counts(counts, keys),
    )
    event_time = in_elected_form("time_text", time_formats)
    return lines_to_entries(
        joined.fillna({"time_ambiguous": False}),
        event_time,
        ["time_ambiguous", *extra_columns],
    )


def parse_upload_entries(
    files: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse all uploads into one entry per file and one per record of an accepted file.

    Records (``is_record``) carry the typed event columns. ``problem`` gives the reason an entry is unusable for the
    profiles, in which case ``line`` holds its raw text. For a file it is 'damaged', 'unrouted', 'not_utf8',
    'record_too_long', 'no_time_column' or 'no_user_column'; for a record 'unclosed_quote', 'malformed' (more
    fields than the header), 'no_time' or 'no_user'. See ``parse_event_time`` for ``time_formats``.
    """
    return lines_to_entries(
        parse_upload_lines(files), parse_event_time("time_text", time_formats)
    )


def select_upload_records(
    entries: DataFrame,
    log_names: Iterable[str] = LOGS,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the well-formed records of the given logs as events, including those missing a user or timestamp.

    For previews, ``columns`` selects a subset of the columns and ``limit`` caps the row count.
    """
    log_names = list(log_names)
    records = entries.filter(WELL_FORMED)
    fields = [
        column
        for column in EVENT_TYPES
        if any(column in LOGS[name].fields for name in log_names)
    ]
    records = filter_by_logs(records, log_names).select(
        *(columns or [*_FILE_COLUMNS, *fields, "missing_fields"])
    )
    return records if limit is None else records.limit(limit)


def filter_by_logs(df: DataFrame, log_names: Iterable[str]) -> DataFrame:
    """Return the files or entries that are routed to one of the given logs."""
    return df.filter(F.col("log_name").isin(*log_names))


def audit_records(
    entries: DataFrame, group_by: Sequence[str] = ("upload_id", "log_name")
) -> DataFrame:
    """Count each accepted file's records, in total and by outcome. Unclosed quotes count as malformed."""
    accepted = entries.filter("is_record OR problem IS NULL")
    return accepted.groupBy(*group_by).agg(
        F.expr("count_if(is_record) AS records"),
        F.expr(f"count_if(problem IN {sql_list(PARSE_ERRORS)}) AS malformed"),
        *(
            F.expr(f"count_if(problem = '{name}') AS {name}")
            for name in ("no_time", "no_user")
        ),
        F.expr("count_if(is_record AND problem IS NULL) AS usable"),
    )
