"""Read any CSV file or directory of CSV files as a typed table with all its columns.

If all files share a header and every line is one well-formed record, as in most exports, Spark's native splittable
CSV scan is used: it prunes columns, runs no Python, and reads any path Spark can open. A validation pass over the
lines checks this first. All other files are read by byte range, which also supports multiline records. Both code
paths return the same rows.
"""

import csv
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weekwatch.functions.csv_text import NULL_TOKENS, numbered_headers, value_under
from weekwatch.functions.literals import sql_list, sql_name
from weekwatch.sources.column_types import unique_names, with_inferred_types
from weekwatch.sources.folders import read_parts, scan_folder
from weekwatch.sources.records import parse_csv_records
from weekwatch.storage.files import escape_glob, exists
from weekwatch.storage.workspace import materialize

MAX_HEADERS = 10_000

_PLAIN_FIELD_PATTERN = r'(?>"(?:[^"\r\x00]++|"")*+"|[^,"\r\x00]*+)'
_CSV_OPTIONS = {"header": True, "escape": '"', "recursiveFileLookup": True}

logger = logging.getLogger(__name__)


def _plain_line_pattern(max_fields: int | None = None) -> str:
    """Build a regex for an empty line or a record of up to ``max_fields`` fields that all CSV readers parse alike."""
    return rf"^(?:(?![\x00-\x20]++\z){_PLAIN_FIELD_PATTERN}(?:,{_PLAIN_FIELD_PATTERN}){{0,{max_fields - 1 if max_fields else ''}}}+)?\r?\z"


def _find_common_header(spark: SparkSession, path: str) -> list[str] | None:
    """Return the header if all files share it and contain only well-formed, single-line UTF-8 records, else None."""
    lines_df = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(
        escape_glob(path)
    )
    first_row = lines_df.select(
        "value", F.col("value").rlike(_plain_line_pattern())
    ).first()
    if not (
        headers := first_row
        and first_row[1]
        and next(csv.reader([first_row.value]), None)
    ):
        return None
    lines_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.expr(
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place"
        ),
        (F.col("value") == first_row.value).alias("is_header"),
        (
            F.is_valid_utf8("value")
            & F.col("value").rlike(_plain_line_pattern(len(headers)))
        ).alias("is_plain"),
    )
    is_compatible = F.expr(
        "bool_and(is_plain) AND min(place) <=> min(IF(is_header, place, NULL)) AS fits"
    )
    return (
        headers
        if lines_df.groupBy("file").agg(is_compatible).filter("NOT fits").isEmpty()
        else None
    )


def _read_string_columns(
    spark: SparkSession, path: str, headers: Sequence[str]
) -> DataFrame:
    names = unique_names(headers)
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in names])
    ).options(**_CSV_OPTIONS)
    exprs = (
        f"IF({name} IN {sql_list(NULL_TOKENS)}, NULL, {name}) AS {name}"
        for name in map(sql_name, names)
    )
    return reader.csv(escape_glob(path)).selectExpr(*exprs)


def _records_to_string_columns(records_df: DataFrame) -> DataFrame:
    """Return one string column per distinct header across all files, ordered by its earliest position."""
    records_df = materialize(records_df.drop("line"), "records")
    for problem, count in (
        records_df.filter("problem IS NOT NULL").groupBy("problem").count().collect()
    ):
        logger.warning("Left out as %s: %d.", problem, count)
    records_df = records_df.filter("problem IS NULL").withColumn(
        "headers", numbered_headers("headers")
    )
    positions_df = records_df.filter("NOT is_record").select(
        F.posexplode("headers").alias("place", "header")
    )
    headers_df = (
        positions_df.groupBy("header")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "header")
    )
    headers = [row.header for row in headers_df.take(MAX_HEADERS + 1)]
    if len(headers) > MAX_HEADERS:
        raise ValueError(
            f"The files have over {MAX_HEADERS} different headers, so they are hardly one table."
        )
    names = unique_names(header.partition(":")[2] for header in headers)
    return (
        records_df.filter("is_record").select(*map(value_under, headers)).toDF(*names)
    )


def _typed(
    raw_df: DataFrame,
    columns: Sequence[str] | None,
    limit: int | None,
    types: Mapping[str, str] | None,
    time_formats: Sequence[str],
) -> DataFrame:
    if unknown := sorted({*(columns or ()), *(types or ())} - set(raw_df.columns)):
        raise ValueError(f"There are no columns {unknown} among {raw_df.columns}.")
    typed_df = with_inferred_types(
        raw_df.select(*map(sql_name, columns or raw_df.columns)), types, time_formats
    )
    return typed_df if limit is None else typed_df.limit(limit)


def to_typed_records(
    records_df: DataFrame,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    types: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert ``parse_csv_records`` output for one or more uploaded files to a typed table, as ``scan_csv`` does."""
    return _typed(
        _records_to_string_columns(records_df), columns, limit, types, time_formats
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    types: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
) -> DataFrame | None:
    """Read the records of the file at ``path``, or of all files under it. Return None if the path does not exist.

    Every column, or each of ``columns``, is cast to the first of ``COLUMN_TYPES`` that fits all its values, unless
    overridden in ``types``; ``limit`` is applied after inference. Missing columns and null tokens are read as null.
    Records with too many fields or an unclosed quote, and files that are not UTF-8, are skipped with a warning.
    """
    if not exists(spark, path):
        return None
    if headers := _find_common_header(spark, path):
        return _typed(
            _read_string_columns(spark, path, headers),
            columns,
            limit,
            types,
            time_formats,
        )
    # Match Spark's native scan, which skips hidden files and reads all others regardless of extension.
    parts_df = scan_folder(spark, path, parsed=bool).filter(
        r"NOT name RLIKE r'(^|/)(\.|_[^=/]*(/|$))'"
    )
    files_df = read_parts(parts_df).withColumn(
        "file_name", F.expr("IF(kind = 'csv', file_name || '.csv', file_name)")
    )
    return to_typed_records(
        parse_csv_records(files_df), columns, limit, types, time_formats
    )
