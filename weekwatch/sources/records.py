"""Parse CSV records with any schema from the chunks produced by ``bundles.unpack``.

Every step is a column expression, and each file is parsed using its own header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.functions.csv_text import (
    has_unclosed_quote,
    split_csv_fields,
    split_csv_lines,
    first_line,
    header_names,
)
from weekwatch.functions.literals import with_pushdown_barrier

FILE_KEY = ["kind", "upload_id", "member"]

# Structural errors in a record, detected from its ``fields`` and the header's column count (``width``).
PARSE_ERRORS = ("unclosed_quote", "malformed")
PARSE_ERROR_SQL = f"CASE WHEN {has_unclosed_quote('fields')} THEN 'unclosed_quote' WHEN size(fields) > width THEN 'malformed' END"


def with_headers(files: DataFrame) -> DataFrame:
    """Add ``header_line``, ``headers`` and ``text`` to each chunk. The first line of ``text`` is never a record."""
    header_sql = "IF(defect IS NULL, string(coalesce(header, content)), NULL)"
    text_sql = r"IF(defect IS NULL, nvl2(header, '\n', '') || string(content), NULL)"
    return (
        files.withColumns(
            {"text": F.expr(text_sql), "header_line": first_line(header_sql)}
        )
        .withColumn("headers", split_csv_fields("header_line"))
        .withColumn("headers", header_names("headers"))
    )


def explode_file_lines(
    chunks: DataFrame, is_readable_sql: str, columns: Sequence[str]
) -> DataFrame:
    """Explode chunks from ``with_headers`` into one row per file header and, if ``is_readable_sql`` holds, per record.

    Returns ``columns`` plus the ``line``, its still-quoted ``fields``, and ``is_record``.
    """
    lines = F.when(F.expr(is_readable_sql), split_csv_lines("text")).otherwise(
        F.array("header_line")
    )
    return (
        chunks.select(
            *columns, "piece", F.posexplode(lines).alias("line_number", "line")
        )
        .filter("IF(line_number = 0, piece = 0, line != '')")
        .withColumn("fields", with_pushdown_barrier(split_csv_fields("line")))
        .selectExpr(*columns, "line_number > 0 AS is_record", "line", "fields")
    )


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per corrupt bundle, per '.csv' file and per record (``is_record``).

    A record has its file's ``headers`` and its own ``fields``, which ``csv_text.field_value`` decodes. ``problem`` is
    a file's defect, 'no_header' for an empty first line, or one of ``PARSE_ERRORS``: an unclosed quote in a record's
    last field, or more fields than the header. When ``problem`` is set, ``line`` holds the raw text.
    """
    chunks = with_headers(
        files.filter("defect = 'damaged' OR endswith(lower(file_name), '.csv')")
    ).withColumns(
        {
            "defect": F.expr("IF(header_line = '', 'no_header', defect)"),
            "width": F.size("headers"),
        }
    )
    lines = explode_file_lines(
        chunks, "defect IS NULL", [*FILE_KEY, "file_name", "defect", "headers", "width"]
    )
    return lines.selectExpr(
        *FILE_KEY,
        "file_name",
        "is_record",
        "headers",
        "IF(is_record, fields, NULL) AS fields",
        f"IF(is_record, {PARSE_ERROR_SQL}, defect) AS problem",
        "nvl2(problem, line, NULL) AS line",
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the files and records that ``parse_csv_records`` could not parse, with the reason."""
    return records.filter("problem IS NOT NULL").select(
        "kind", "upload_id", "file_name", "problem", "line"
    )
