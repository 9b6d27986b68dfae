import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables, write_table
from weekwatch.session import session_builder
from weekwatch.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def large_scale_paths(monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr("weekwatch.operators.joins.BROADCAST_ROWS", 0)
    monkeypatch.setattr("weekwatch.operators.joins.LANE_ROWS", 20)
    monkeypatch.setattr("weekwatch.operators.percentiles.MOST_VALUES_PER_GROUP", 5)
    monkeypatch.setattr("weekwatch.operators.splitting.MOST_LISTED_ROWS", 1)
    monkeypatch.setattr("weekwatch.operators.mail.MOST_INLINE_WORDS", 2)


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and adaptive query execution, which would coalesce small partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
