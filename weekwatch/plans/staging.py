"""Staging job: unpack uploads, store the raw log files, and build a manifest of received files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.operators.joins import skew_safe_join
from weekwatch.sources.bundles import FILES_SCHEMA
from weekwatch.sources.uploads import Uploads, unpack_uploads
from weekwatch.storage.tables import BatchTable
from weekwatch.storage.workspace import materialize

_SCHEMA = f"{FILES_SCHEMA}, log_name string"


class StagingArea:
    """Staged files, stored as rows in a table partitioned by log name.

    Rows are keyed by upload and position within the upload, so files with the same name never collide.
    Storing them in Parquet avoids the small-files problem of one file system entry per upload.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(spark, folder, _SCHEMA, partition_by=["log_name"])

    def stage(self, uploads: Uploads) -> None:
        """Atomically stage the uploads that are not yet staged."""
        if self._table.batches():
            uploads = Uploads(*map(self._unstaged, uploads, ("'csv'", "'zip'", "kind")))
        files_df = unpack_uploads(uploads)
        self._table.append(
            files_df.withColumn("content", F.expr("nvl2(log_name, content, NULL)")),
            uuid.uuid4().hex,
        )

    def files(self) -> DataFrame:
        """Return the staged files in the schema that the upload readers expect."""
        return self._table.read()

    def manifest(self) -> DataFrame:
        """Return one row per received file or corrupt bundle, with its ``outcome``."""
        outcome_expr = "CASE WHEN defect = 'damaged' THEN defect WHEN log_name IS NULL THEN 'ignored' ELSE 'staged' END"
        columns = [
            "kind",
            "upload_id",
            "file_name",
            "log_name",
            f"{outcome_expr} AS outcome",
            "size_bytes",
        ]
        return self.files().filter("piece = 0").selectExpr(*columns)

    def _unstaged(
        self, uploads_df: DataFrame | None, kind_expr: str
    ) -> DataFrame | None:
        if uploads_df is None:
            return None
        # Anti-join only the key columns to avoid shuffling the contents of already staged uploads.
        join_keys = ["kind", "upload_id"]
        uploads_df = uploads_df.withColumn("kind", F.expr(kind_expr))
        new_ids_df = uploads_df.select(join_keys).join(
            self.files().select(join_keys).distinct(), join_keys, "left_anti"
        )
        return skew_safe_join(
            uploads_df, materialize(new_ids_df, "new-uploads"), join_keys, "left_semi"
        )
