"""Mail ingestion: convert a folder of raw message archives into a mail log for downstream jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from weekwatch.operators.joins import skew_safe_join
from weekwatch.session import concurrently, union_all
from weekwatch.sources.listing import list_files
from weekwatch.sources.mail_archives import decode_messages, read_raw_messages
from weekwatch.sources.tables import SCHEMAS, table_path
from weekwatch.storage.exports import publish, write_export
from weekwatch.storage.files import join_path, next_version
from weekwatch.storage.workspace import materialize


def import_mail(spark: SparkSession, archive_folder: str, output_folder: str) -> str:
    """Read the archives under ``archive_folder`` recursively into a new ``mail_log.parquet``, one row per message.

    Returns the folder containing the log: the next version of 'logs' in ``output_folder``, usable as input to any job.
    Duplicates and messages without a sender or date are retained. Corrupt archives, which are skipped entirely, and
    messages marked 'too_large', 'no_headers' or 'undecodable' are exported as 'quarantine'.
    """
    raw_df = materialize(
        read_raw_messages(list_files(spark, archive_folder)), "raw-mail"
    )
    quarantine_cols = ["archive", "member", "problem"]
    corrupt_df = raw_df.filter("problem = 'damaged'")
    intact_df = skew_safe_join(
        raw_df, corrupt_df.select("archive"), ["archive"], "left_anti"
    )
    messages_df = materialize(decode_messages(intact_df), "messages")
    quarantine_df = union_all(
        [
            corrupt_df.select(quarantine_cols),
            messages_df.filter("problem IS NOT NULL").select(quarantine_cols),
        ]
    )
    mail_log_df = messages_df.filter("problem IS NULL").select(
        StructType.fromDDL(SCHEMAS["mail_log"]).names
    )
    with next_version(spark, join_path(output_folder, "logs")) as version_folder:
        concurrently(
            spark,
            lambda: mail_log_df.write.parquet(table_path(version_folder, "mail_log")),
            lambda: write_export(quarantine_df, output_folder, "quarantine"),
        )
    publish(spark, output_folder, ["logs", "quarantine"])
    return version_folder
