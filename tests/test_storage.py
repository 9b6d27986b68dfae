from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.cluster import as_bare_cluster, as_cluster
from tests.helpers import assert_same_rows
from weekwatch.session import shuffle_partitions, small_table
from weekwatch.storage.exports import read_export, write_export
from weekwatch.storage.tables import BatchTable
from weekwatch.storage.weekly import WeeklyTable
from weekwatch.storage.workspace import materialize, get_scratch_root

SCHEMA = "key string, value int"
WEEK_EXPR = "IF(key = 'c', DATE '2025-01-06', DATE '2025-01-13')"


@pytest.mark.parametrize("slices", [1, 3])
def test_upsert_inserts_updates_and_deletes(spark, tmp_path, slices):
    table, expected = (
        WeeklyTable(
            spark, str(tmp_path / "odd [name]"), SCHEMA, ["key"], WEEK_EXPR, slices
        ),
        {},
    )
    assert table.read().count() == 0
    for label, changes in enumerate(
        [
            {"a": 1, "b": 1},
            {"a": 2, "c": 1},
            {"b": 0},
            {"b": 3, "c": 0, None: 1},
            {},
            {"a": 0},
        ]
    ):
        assert table.upsert(
            small_table(spark, changes.items(), SCHEMA),
            str(label),
            withdraw=F.col("value") == 0,
        )
        expected |= changes
        assert_same_rows(
            table.read(), [(key, value) for key, value in expected.items() if value]
        )
    assert not table.upsert(small_table(spark, [("a", 9)], SCHEMA), "0")
    assert table.labels() == list("012345")


def test_upsert_skips_unaffected_week_partitions(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), SCHEMA, ["key"], WEEK_EXPR)
    table.upsert(small_table(spark, [("a", 1), ("c", 1)], SCHEMA), "both-weeks")
    (unaffected_file,) = tmp_path.glob("*/week=2025-01-06/*/*.parquet")
    unaffected_file.write_bytes(b"made up: any attempt to read this fails")
    for value in (2, 3, 4):
        changes = small_table(spark, [("a", value), ("never there", 0)], SCHEMA)
        table.upsert(changes, str(value), withdraw=F.col("value") == 0)
    assert list(tmp_path.glob("*/week=2025-01-06/*/*.parquet")) == [unaffected_file]
    assert_same_rows(table.read(["2025-01-13"]), [("a", 4)])
    written_df = spark.read.parquet(
        *map(str, tmp_path.glob("*/week=2025-01-13/*/*.parquet"))
    )
    assert_same_rows(written_df.select("key").distinct(), [("a",)])


def test_single_key_upsert_rewrites_only_affected_slice(spark, tmp_path):
    df = spark.range(1600).selectExpr("string(id) AS key", "1 AS value")
    WeeklyTable(spark, str(tmp_path), SCHEMA, ["key"], WEEK_EXPR, slices=16).upsert(
        df, "all"
    )
    table = WeeklyTable(spark, str(tmp_path), SCHEMA, ["key"], WEEK_EXPR, slices=5)
    table.upsert(small_table(spark, [("7", 2)], SCHEMA), "late")
    assert spark.read.parquet(str(next(tmp_path.glob("*-late")))).count() < 140
    assert_same_rows(table.read(), df.selectExpr("key", "IF(key = '7', 2, 1)"))
    assert_same_rows(table.upserted("late"), [("7", 2)])
    (superseded_dir,) = table.superseded()
    assert not any(f"{superseded_dir}/" in path for path in table.read().inputFiles())
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_replace_overwrites_all_keys_and_weeks(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), SCHEMA, ["key"], WEEK_EXPR)
    table.upsert(small_table(spark, [("a", 1), ("b", 1), ("c", 1)], SCHEMA), "first")
    assert table.replace(small_table(spark, [("b", 2)], SCHEMA), "second")
    assert_same_rows(
        WeeklyTable(spark, str(tmp_path), SCHEMA, ["key"], WEEK_EXPR).read(), [("b", 2)]
    )


def test_bucketed_table_file_count_stays_bounded(spark, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), SCHEMA, ["key"], WEEK_EXPR, bucketed=True)
    for step in range(4):
        table.upsert(
            spark.range(50 * step, 50 * step + 99).selectExpr(
                "string(id) key", f"{step} value"
            ),
            str(step),
        )
    assert_same_rows(
        table.read(), [(str(key), min(key // 50, 3)) for key in range(249)]
    )
    assert len(table.read().inputFiles()) <= 2 * shuffle_partitions(spark)


def test_batch_without_commit_marker_is_ignored(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr("weekwatch.storage.files.touch", lambda *_: None)
        table.append(small_table(spark, [("lost", 1)], SCHEMA), "first")
    assert table.append(small_table(spark, [("kept", 1)], SCHEMA), "first")
    assert_same_rows(table.read(), [("kept", 1)])


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        BatchTable(spark, str(tmp_path), SCHEMA).append(
            small_table(spark, [], SCHEMA), "../x"
        )


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3), "ids").inputFiles()
    )


def test_cluster_requires_shared_scratch_root(monkeypatch):
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster)
    cluster.conf["spark.checkpoint.dir"] = "file:/scratch"
    monkeypatch.setattr("weekwatch.storage.workspace._is_shared_mount", lambda *_: True)
    assert get_scratch_root(cluster) == "file:/scratch"
    monkeypatch.setattr(
        "weekwatch.storage.workspace._is_shared_mount", lambda *_: False
    )
    with pytest.raises(RuntimeError, match="local to each machine"):
        get_scratch_root(cluster)
    cluster.conf["spark.weekwatch.sharedMount"] = "true"
    assert get_scratch_root(cluster) == "file:/scratch"


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_cluster_materializes_on_shared_mount_and_probes_once(spark, tmp_path, scheme):
    with as_cluster(spark, f"{scheme}{tmp_path}"):
        for row_count in (3, 5):
            assert_same_rows(
                materialize(spark.range(row_count), "ids"), spark.range(row_count)
            )
    assert len(list(tmp_path.glob("weekwatch/ids-*"))) == 2
    assert len(list(tmp_path.glob("weekwatch/mount-probe-*"))) == 1


@pytest.mark.parametrize("unseen", ["part-*", "part-00000-*"])
def test_scratch_root_is_rejected_when_task_output_is_not_visible(
    spark, tmp_path, monkeypatch, unseen
):
    def simulate_executor_local_store(df, output_dir):
        df.write.parquet(output_dir)
        visible_files = set(Path(output_dir).glob("part-*")) - set(
            Path(output_dir).glob(unseen)
        )
        return spark.read.schema(df.schema).parquet(*map(str, visible_files))

    monkeypatch.setattr(
        "weekwatch.storage.workspace.store", simulate_executor_local_store
    )
    with as_cluster(spark, str(tmp_path)):
        for _ in range(2):
            with pytest.raises(RuntimeError, match="local to each machine"):
                get_scratch_root(spark)


def test_cluster_without_checkpoint_dir_falls_back_to_warehouse(spark, tmp_path):
    with as_bare_cluster(spark, tmp_path):
        assert_same_rows(materialize(spark.range(5), "ids"), spark.range(5))
    assert [path.name for path in tmp_path.iterdir()] == ["weekwatch-scratch"]
    assert len(list(tmp_path.glob("weekwatch-scratch/weekwatch/ids-*"))) == 1


def test_node_local_warehouse_is_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "weekwatch.storage.workspace._is_shared_mount", lambda *_: False
    )
    with as_bare_cluster(spark, tmp_path), pytest.raises(
        RuntimeError, match="local to each machine"
    ):
        get_scratch_root(spark)


def test_export_supersedes_previous_version_without_deleting_files(spark, tmp_path):
    export_dir = tmp_path / "odd [name]"
    schema = spark.range(0).schema
    write_export(spark.range(5), str(export_dir), "ids")
    (export_dir / "ids" / "notes.txt").write_text("mine")
    original_files = {
        path: path.read_bytes() for path in export_dir.rglob("*") if path.is_file()
    }
    for row_count in (2, 0):
        write_export(spark.range(row_count), str(export_dir), "ids")
        assert_same_rows(
            read_export(spark, str(export_dir), "ids", schema), spark.range(row_count)
        )
    assert {path: path.read_bytes() for path in original_files} == original_files


def test_failed_export_keeps_previous_version_current(spark, tmp_path):
    export_dir = str(tmp_path)
    schema = spark.range(0).schema
    with pytest.raises(FileNotFoundError, match="no finished export"):
        read_export(spark, export_dir, "ids", schema)
    write_export(spark.range(5), export_dir, "ids")
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('stopped on purpose'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        write_export(failing_df, export_dir, "ids")
    assert read_export(spark, export_dir, "ids", schema).count() == 5
    write_export(spark.range(3), export_dir, "ids")
    assert read_export(spark, export_dir, "ids", schema).count() == 3
