"""Helpers that patch a local Spark session to simulate running on a cluster."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def as_cluster(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mock a standalone master URL (never connected to) and report ``folder`` as the checkpoint directory."""
    original_get = spark.conf.get

    def mock_get(key: str, *default) -> str | None:
        return folder if key == "spark.checkpoint.dir" else original_get(key, *default)

    with patch.object(spark.sparkContext, "master", "spark://head:7077"), patch.object(
        spark.conf, "get", mock_get
    ):
        yield


def assert_runs_on_shared_mount(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str, mount: Path
) -> None:
    """Assert that ``query`` returns rows on a simulated cluster and writes scratch tables to the shared ``mount``."""
    with as_cluster(spark, mount.as_uri()):
        assert query(spark, data_dir).collect()
    assert [
        path
        for path in mount.glob("weekwatch/*")
        if not path.name.startswith("mount-probe")
    ]


@contextmanager
def as_bare_cluster(spark: SparkSession, warehouse: Path) -> Iterator[None]:
    """Simulate a cluster like ``as_cluster``, but with a ``warehouse`` directory and no checkpoint directory."""
    original_get = spark.conf.get
    sc = spark.sparkContext

    def mock_get(key: str, *default) -> str | None:
        return (
            warehouse.as_uri()
            if key == "spark.sql.warehouse.dir"
            else original_get(key, *default)
        )

    checkpoint_patch = patch.multiple(
        sc, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with checkpoint_patch, patch.object(spark.conf, "get", mock_get), as_cluster(
        spark, ""
    ):
        yield


def assert_runs_in_warehouse(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str, warehouse: Path
) -> None:
    """Assert that ``query`` returns rows and writes scratch tables to ``warehouse``.

    The query runs on a simulated cluster with no checkpoint directory.
    """
    with as_bare_cluster(spark, warehouse):
        assert query(spark, data_dir).collect()
    assert [
        path
        for path in warehouse.glob("weekwatch-scratch/weekwatch/*")
        if not path.name.startswith("mount-probe")
    ]
