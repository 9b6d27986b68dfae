"""Queries on the CSV files and ZIP bundles that branch offices upload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import SOURCE_LOGS
from weekwatch.plans.intake import Intake, take_in, unusable_entries, upload_profile
from weekwatch.plans.staging import StagingArea
from weekwatch.sources.bundles import is_csv
from weekwatch.sources.column_types import profile_columns
from weekwatch.sources.records import parse_csv_records
from weekwatch.sources.tables import read_table, read_uploads
from weekwatch.sources.uploads import (
    Uploads,
    check_headers,
    audit_records,
    parse_upload_entries,
    unpack_uploads,
)
from weekwatch.storage.workspace import new_scratch_path


def _read_loose_files(
    spark: SparkSession, data_dir: str, log_names: Sequence[str] | None = None
) -> DataFrame:
    return unpack_uploads(
        Uploads(loose=read_table(spark, data_dir, "csv_uploads")), log_names
    )


def _profile(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return upload_profile(
        unpack_uploads(read_uploads(spark, data_dir), SOURCE_LOGS[source]), source
    )


def _ingest_loose_files(
    spark: SparkSession, data_dir: str, log_names: Sequence[str], folder: str | None
) -> Intake:
    return take_in(
        _read_loose_files(spark, data_dir, log_names),
        folder or new_scratch_path(spark, "intake"),
    )


def stage_uploads(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stage the log files of every new upload and return a manifest of all received files with their status."""
    staging_area = StagingArea(spark, folder or new_scratch_path(spark, "staging"))
    staging_area.stage(read_uploads(spark, data_dir))
    return staging_area.manifest()


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each standalone file's header and return its log, user and time columns, and validation result."""
    checked_df = check_headers(_read_loose_files(spark, data_dir).filter("piece = 0"))
    return checked_df.select(
        "upload_id",
        "log_name",
        "user_column",
        "time_column",
        "missing_fields",
        "verdict",
    )


def read_host_csvs(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    columns: Sequence[str] = (
        "upload_id",
        "log_name",
        "user_name",
        "event_time",
        "pc",
        "activity",
        "bytes",
    ),
    limit: int | None = None,
) -> DataFrame:
    """Read the records of all standalone logon, file and device CSVs, quarantining invalid data.

    Pass fewer ``columns`` or a row ``limit`` for a quick preview.
    """
    return _ingest_loose_files(spark, data_dir, SOURCE_LOGS["host"], folder).records(
        columns=columns, limit=limit
    )


def read_auth_csvs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the records of all standalone authentication CSVs, quarantining invalid data."""
    columns = [
        "upload_id",
        "user_name",
        "event_time",
        "src_host",
        "dst_host",
        "success",
    ]
    return _ingest_loose_files(spark, data_dir, ["auth"], folder).records(
        columns=columns
    )


def read_mail_csvs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Read the records of all standalone mail CSVs, quarantining invalid data."""
    columns = [
        "upload_id",
        "user_name",
        "event_time",
        "sender",
        "recipients",
        "subject",
        "body",
    ]
    return _ingest_loose_files(spark, data_dir, ["mail"], folder).records(
        columns=columns
    )


def read_zip_bundles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest all fields of the five logs from every bundle, and return each record's origin, user and event time."""
    files_df = unpack_uploads(
        Uploads(bundles=read_table(spark, data_dir, "zip_uploads"))
    )
    records_df = take_in(
        files_df, folder or new_scratch_path(spark, "intake")
    ).records()
    return records_df.selectExpr(
        "upload_id", "file_name AS member_name", "log_name", "user_name", "event_time"
    )


def upload_record_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Audit every record of each accepted standalone file, quarantining the invalid ones."""
    return audit_records(
        take_in(
            _read_loose_files(spark, data_dir),
            folder or new_scratch_path(spark, "intake"),
        ).entries
    )


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every corrupt bundle, rejected file and invalid record with the reason, to report back to its branch."""
    return unusable_entries(
        parse_upload_entries(unpack_uploads(read_uploads(spark, data_dir)))
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every uploaded CSV, including non-log files: count its values and infer their type."""
    files_df = unpack_uploads(read_uploads(spark, data_dir), parsed=is_csv)
    return profile_columns(parse_csv_records(files_df)).drop("member")


def upload_host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the host profile from both standalone files and bundle members."""
    return _profile(spark, data_dir, "host")


def upload_auth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the auth profile from both standalone files and bundle members."""
    return _profile(spark, data_dir, "auth")


def upload_mail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mail profile from both standalone files and bundle members."""
    return _profile(spark, data_dir, "mail")
