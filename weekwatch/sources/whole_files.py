"""Read a folder with Spark's ``binaryFile`` source, for file systems and credentials available only through Hadoop.

Each file is loaded whole by one task and split into chunks there, like an upload stored inline in a table. The
source's limitations apply: it skips empty files and names that start with '_' or '.', and fails on a 2 GB file.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.sources.folders import ZIP_SIGNATURES
from weekwatch.sources.uploads import Uploads, infer_log_name
from weekwatch.storage.files import escape_glob, exists, qualify_path


def read_whole_files(
    spark: SparkSession, folder: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Recursively read each file's relative ``name`` and ``content``. Paths in ``exclude`` are never opened."""
    root = qualify_path(spark, folder)
    if not exists(spark, root):
        raise FileNotFoundError(f"{folder} does not exist.")
    root_regex = f"^(?:[^/]+/+){{{len(re.findall('[^/]+', root))}}}"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(root))
    )
    if exclude:
        files = files.filter(
            ~F.col("_metadata.file_path").rlike(
                f"{root_regex}({'|'.join(map(re.escape, exclude))})(/|$)"
            )
        )
    return files.select(
        F.regexp_replace("path", f"{root_regex}|^.*/", "").alias("name"), "content"
    )


def as_uploads(files: DataFrame) -> Uploads:
    """Split files into ZIP bundles, detected by extension or magic bytes, and standalone files.

    Part files in a folder such as 'auth.csv' use the folder's name.
    """
    is_bundle = F.lower("name").endswith(".zip") | F.substring("content", 1, 4).isin(
        *ZIP_SIGNATURES
    )
    is_part_file = (
        infer_log_name("folder").isNotNull() & infer_log_name("name").isNull()
    )
    files = files.withColumns(
        {
            "upload_id": F.xxhash64("name", "content"),
            "folder": F.regexp_extract("name", "^(.*)/part-[^/]*$", 1),
        }
    )
    file_name = (
        F.when(is_part_file, F.col("folder"))
        .otherwise(F.col("name"))
        .alias("file_name")
    )
    return Uploads(
        loose=files.filter(~is_bundle).select(
            "upload_id", file_name, F.col("content").cast("string").alias("csv_text")
        ),
        bundles=files.filter(is_bundle).selectExpr(
            "upload_id", "name AS file_name", "content AS payload"
        ),
    )
