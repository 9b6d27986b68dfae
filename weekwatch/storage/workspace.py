"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

DataFrames that a job reads more than once are materialized there. This truncates their lineage,
so losing an executor only reruns the tasks that were running on it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekwatch.session import for_each
from weekwatch.storage.files import join_path, escape_glob, qualify_path, store

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHARED_MOUNT_SETTING = "spark.weekwatch.sharedMount"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

# The hyphen makes this an invalid table name, so it cannot collide with a catalog table.
_WAREHOUSE_SCRATCH = "weekwatch-scratch"

_shared_mounts: set[tuple[str, str]] = set()


def _unique_path(folder: str, label: str) -> str:
    return join_path(folder, "weekwatch", f"{label}-{uuid.uuid4().hex}")


def _is_shared_mount(spark: SparkSession, folder: str) -> bool:
    """Check that rows written to ``folder`` by one task per core can all be read. Success is cached per application.

    Files on a node's local disk are left out of the commit, so a table stored there would silently lose rows.
    """
    cache_key = (spark.sparkContext.applicationId, folder)
    num_tasks = spark.sparkContext.defaultParallelism
    if cache_key not in _shared_mounts:
        if (
            store(
                spark.range(num_tasks, numPartitions=num_tasks),
                _unique_path(folder, "mount-probe"),
            ).count()
            != num_tasks
        ):
            return False
        _shared_mounts.add(cache_key)
    return True


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, or else one in a cluster's warehouse or a local temporary one.

    On a cluster a ``file:`` folder must be a mount that all machines share. A small write tries that out, unless
    ``SHARED_MOUNT_SETTING`` vouches for it.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    master = spark.sparkContext.master.partition("[")[0]
    if not folder and master == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weekwatch-"))
        return spark.sparkContext.getCheckpointDir()
    if not folder and (warehouse := spark.conf.get(WAREHOUSE_SETTING, None)):
        folder = join_path(warehouse, _WAREHOUSE_SCRATCH)
    if not folder:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    assume_shared = (
        master in ("local", "local-cluster")
        or spark.conf.get(SHARED_MOUNT_SETTING, None) == "true"
    )
    needs_probe = not assume_shared and (
        folder.startswith("file:") or qualify_path(spark, folder).startswith("file:")
    )
    if needs_probe and not _is_shared_mount(spark, folder):
        raise RuntimeError(
            f"{folder} is local to each machine. Set {CHECKPOINT_SETTING} to a folder that all share."
        )
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return _unique_path(get_scratch_root(spark), label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, enabling pruning and predicate pushdown."""
    return store(rows, new_scratch_path(rows.sparkSession, label))


def materialize_parts(
    spark: SparkSession,
    names: Iterable[str],
    build_part: Callable[[str], DataFrame],
    label: str,
) -> DataFrame:
    """Materialize the union of ``build_part(name)`` over ``names``. All parts must have the same schema.

    The parts are planned and written concurrently, and each is split into tasks according to its own size.
    """
    folder = new_scratch_path(spark, label)

    def write_part(name: str) -> StructType:
        part_df = build_part(name)
        part_df.write.parquet(join_path(folder, name))
        return part_df.schema

    schema, *_ = for_each(spark, names, write_part).values()
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(escape_glob(folder))
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use this for very wide rows or when partitioning must be preserved."""
    sc = rows.sparkSession.sparkContext
    folder = get_scratch_root(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
