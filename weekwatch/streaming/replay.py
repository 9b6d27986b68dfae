"""Backfill streaming jobs by replaying stored tables in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.sources.tables import read_table, table_path
from weekwatch.storage.files import store
from weekwatch.storage.workspace import new_scratch_path
from weekwatch.streaming.runner import StreamSettings, read_stream

DEFAULT_BATCHES = 3


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream all rows of a stored table, unchanged, in approximately ``num_batches`` micro-batches.

    The file source cannot split a file across micro-batches. A table with enough files is read in place;
    otherwise it is first copied to scratch storage, partitioned by ``received_at`` week modulo ``num_batches``.
    """
    folder = table_path(data_dir, table)
    df = read_table(spark, data_dir, table)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        folder = new_scratch_path(spark, f"replay-{table}")
        partition_id = F.expr(
            f"pmod(unix_date(trunc(date(received_at), 'week')) div 7, {num_batches})"
        )
        num_files = len(
            store(
                df.withColumn("turn", partition_id), folder, partition_by=["turn"]
            ).inputFiles()
        )
    return read_stream(
        spark, folder, table, files_per_batch=max(1, math.ceil(num_files / num_batches))
    )


def replay_settings(spark: SparkSession) -> StreamSettings:
    """Return replay settings with one state partition per core, since each adds a commit per micro-batch.

    Tables use one slice per week: a replayed batch contains whole weeks, so it would rewrite every slice anyway.
    """
    return StreamSettings(
        state_partitions=spark.sparkContext.defaultParallelism, table_slices=1
    )
