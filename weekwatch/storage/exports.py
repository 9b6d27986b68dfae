"""CSV exports for analysts and downstream tools, with a reader that restores them losslessly.

An export is a directory of numbered versions, and readers use the latest committed one. A rerun therefore replaces
an export atomically, a failed run leaves the previous version current, and no file is ever deleted. Downstream tools
can ignore the versioning: a manifest at a fixed path lists the exports of the last run that completed all of them.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from weekwatch.session import for_each, session_of
from weekwatch.storage import files

LATEST_MANIFEST = "latest.json"

# Escape quotes by doubling them. Disable trimming because whitespace is significant in user names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _array_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, ArrayType)]


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV part files, each with a header. Arrays are serialized as JSON."""
    json_columns = {
        field.name: F.to_json(field.name) for field in _array_fields(df.schema)
    }
    df.withColumns(json_columns).write.options(**_CSV_OPTIONS).csv(path)


def write_export(df: DataFrame, folder: str, name: str) -> None:
    """Write ``df`` as the next version of the export ``name`` in ``folder``."""
    with files.next_version(df.sparkSession, files.join_path(folder, name)) as path:
        write_csv(df, path)


def write_exports(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Export ``tables`` concurrently, using each key as the export name."""
    if tables:
        for_each(
            session_of(tables),
            tables,
            lambda name: write_export(tables[name], folder, name),
        )


def publish(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Write ``LATEST_MANIFEST``, mapping each committed export in ``names`` to its current version's relative path."""
    current_versions = {
        name: files.current_version(spark, files.join_path(folder, name))
        for name in sorted(names)
    }
    manifest = {
        name: files.version_path(name, files.version_number(path))
        for name, path in current_versions.items()
        if path
    }
    files.write_text(
        spark,
        files.join_path(folder, LATEST_MANIFEST),
        json.dumps(manifest, indent=2) + "\n",
    )


def export_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the directory of an export's current version. Raises ``FileNotFoundError`` if none is committed."""
    if path := files.current_version(spark, files.join_path(folder, name)):
        return path
    raise FileNotFoundError(f"{folder} holds no finished export {name!r}.")


def read_export(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read an export's current version using its original schema."""
    array_fields = _array_fields(schema)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if f in array_fields else f for f in schema]
    )
    reader = spark.read.schema(csv_schema).options(multiLine=True, **_CSV_OPTIONS)
    df = reader.csv(files.escape_glob(export_path(spark, folder, name)))
    return df.withColumns(
        {field.name: F.from_json(field.name, field.dataType) for field in array_fields}
    )
