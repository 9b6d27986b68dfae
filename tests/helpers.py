"""Helpers for building small tables and comparing results regardless of row order."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekwatch.queries.definitions import build_definition_sql
from weekwatch.session import small_table
from weekwatch.sources.tables import SCHEMAS, table_path

RECEIVED_AT = datetime(2025, 2, 10)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_table_df(
    spark: SparkSession, table: str, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a collector table from a subset of its columns, with defaults for IDs and ``received_at``."""
    column_names = StructType.fromDDL(SCHEMAS[table]).names
    records = (
        {
            "event_id": index,
            "upload_id": index,
            "received_at": RECEIVED_AT,
        }
        | dict(zip(columns.split(), row, strict=True))
        for index, row in enumerate(rows)
    )
    return small_table(
        spark,
        ([record.get(name) for name in column_names] for record in records),
        SCHEMAS[table],
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_reference_sql(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        result = connection.sql(build_definition_sql(query_name))
        return list(result.columns), result.fetchall()


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()
