"""Tests for the batch jobs: results, exports, failure recovery and idempotent reruns."""

import json
import os
from datetime import date
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    assert_same_rows,
    ts,
    rows_of,
    run_reference_sql,
    make_table_df,
)
from tests.plain_uploads import read_bundle_members, read_csv_uploads, reference_profile
from weekwatch.catalog import SOURCE_LOGS, SOURCES
from weekwatch.operators.splitting import Shuffle, TooFewRowsError
from weekwatch.plans import detection, routine
from weekwatch.plans.detection import DECISIONS_EXPORT, MAPPING_EXPORT
from weekwatch.plans.features import materialize_profiles_and_log_sizes
from weekwatch.plans.profile_store import ProfileStore, split_into_monthly_batches
from weekwatch.plans.staging import StagingArea
from weekwatch.queries import baseline, jobs, logs, models
from weekwatch.sources.events import LogSchemaError
from weekwatch.sources.tables import read_logs, read_uploads
from weekwatch.storage.exports import LATEST_MANIFEST, read_export
from weekwatch.storage.weekly import WeeklyTable

REPORTS = {
    "run_summary",
    "training_losses",
    "anomaly_rate",
    "score_histograms",
    "score_density_grid",
    LATEST_MANIFEST,
}
TAGGED_OUTPUTS = {
    DECISIONS_EXPORT,
    MAPPING_EXPORT,
    "top_tagged_anomalies",
    "top_tags",
    *REPORTS,
}


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def list_outputs(folder) -> set[str]:
    return {path.name for path in folder.iterdir()}


@pytest.fixture(scope="module")
def output_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module")
def explained(spark, awkward_dir, output_folder):
    return jobs.detect_and_explain(spark, awkward_dir, str(output_folder))


def test_main_job_fuses_source_scores(spark, awkward_dir, explained):
    scores = {}
    for source, key, *values in rows_of(models.source_scores(spark, awkward_dir)):
        scores.setdefault(key, {})[source] = values
    expected = []
    for key, by_source in scores.items():
        columns = [
            value for source in SOURCES for value in by_source.get(source, [None] * 3)
        ]
        votes, forest_scores, errors = map(sum, zip(*by_source.values(), strict=True))
        expected.append(
            (
                key,
                *columns,
                len(by_source),
                votes,
                int(votes >= len(by_source) / 2),
                (forest_scores + errors) / len(by_source) / 2,
            )
        )
    assert_same_rows(explained.select(explained.columns[:14]), expected)


def test_rerun_on_repartitioned_logs_replaces_exports_with_same_rows(
    spark, awkward_dir, explained, output_folder
):
    repartitioned_logs = {
        name: df.repartition(3, "event_id")
        for name, df in read_logs(spark, awkward_dir).items()
    }
    run = detection.detect_and_explain(repartitioned_logs, str(output_folder))
    assert list_outputs(output_folder) == TAGGED_OUTPUTS
    for name, written_df in {
        MAPPING_EXPORT: run.explained,
        DECISIONS_EXPORT: run.decisions,
    }.items():
        reloaded_df = read_export(spark, str(output_folder), name, written_df.schema)
        assert sorted(rows_of(reloaded_df)) == sorted(
            rows_of(explained.select(written_df.columns))
        )


def test_mapping_export_is_readable_by_pandas(explained, output_folder):
    exported = pd.concat(
        map(pd.read_csv, max((output_folder / MAPPING_EXPORT).iterdir()).glob("*.csv"))
    )
    assert_same_rows(
        zip(exported.entity_key, map(json.loads, exported.tags), strict=True),
        explained.select("entity_key", "tags"),
    )


def test_mapping_export_is_skipped_without_decisions(explained, tmp_path):
    assert not detection.export_mapping(explained.limit(0), str(tmp_path))
    assert not list_outputs(tmp_path)


def test_detection_only_job_ranks_same_decisions_as_main_job(
    spark, awkward_dir, explained, tmp_path
):
    top_df = jobs.detect_top_anomalies(spark, awkward_dir, str(tmp_path))
    ranked = sorted(
        rows_of(explained.select(top_df.columns[1:])),
        key=lambda row: (-row[1], -row[-1], row[0]),
    )
    assert_same_rows(top_df, [(rank, *row) for rank, row in enumerate(ranked[:20], 1)])
    assert list_outputs(tmp_path) == {DECISIONS_EXPORT, "top_anomalies", *REPORTS}


def test_aligned_job_scores_aligned_test_split(spark, small_dir, tmp_path):
    top_df = jobs.detect_aligned_top_tagged(spark, small_dir, str(tmp_path))
    mapping = read_export(
        spark,
        str(tmp_path),
        MAPPING_EXPORT,
        StructType.fromDDL(detection.MAPPING_SCHEMA),
    ).collect()
    ranked = sorted(
        mapping, key=lambda row: (-row.fused_flag, -row.composite_score, row.entity_key)
    )[:30]
    assert_same_rows(
        top_df,
        [
            (rank, *(row[name] for name in top_df.columns[1:]))
            for rank, row in enumerate(ranked, 1)
        ],
    )
    baseline_df = baseline.fused_decisions_aligned(spark, small_dir)
    decisions_df = read_export(
        spark, str(tmp_path), DECISIONS_EXPORT, baseline_df.schema
    )
    coverage_columns = [
        "entity_key",
        *(F.isnull(f"{source}_iso") for source in SOURCES),
    ]
    assert_same_rows(
        decisions_df.select(coverage_columns), baseline_df.select(coverage_columns)
    )


@pytest.mark.parametrize(
    "sources", [*combinations(SOURCES, 1), *combinations(SOURCES, 2)]
)
def test_missing_source_does_not_affect_other_scores(
    spark, awkward_dir, explained, sources
):
    available_logs = {
        "logon",
        *(name for source in sources for name in SOURCE_LOGS[source]),
    }
    run = detection.detect(
        read_logs(spark, awkward_dir, available_logs), explaining=True
    )
    score_columns = [
        f"{source}_{score}"
        for source in sources
        for score in ("ae_flag", "iso", "ae_err")
    ]
    assert (
        set(run.missing_logs)
        == {"logon", "file", "device", "auth", "mail"} - available_logs
    )
    assert run.decisions.columns[1:-4] == score_columns
    assert_same_rows(
        run.explained.select("entity_key", *score_columns),
        explained.select("entity_key", *score_columns).dropna(
            "all", subset=score_columns
        ),
    )


def test_writes_both_exports_without_host_logs(spark, awkward_dir, tmp_path):
    result = jobs.detect_with_missing_log(spark, awkward_dir, str(tmp_path))
    for name, written_df in {
        MAPPING_EXPORT: result,
        DECISIONS_EXPORT: result.select(result.columns[:11]),
    }.items():
        assert_same_rows(
            read_export(spark, str(tmp_path), name, written_df.schema), written_df
        )
    with pytest.raises(FileExistsError, match="tags of an earlier run"):
        detection.detect(read_logs(spark, awkward_dir, ["auth"])).write(str(tmp_path))


def test_writes_nothing_without_complete_source(spark, awkward_dir, tmp_path):
    for log_names in ([], ["logon", "file"]):
        assert (
            detection.detect_and_explain(
                read_logs(spark, awkward_dir, log_names), str(tmp_path)
            )
            is None
        )
    assert not list_outputs(tmp_path)


def test_validation_errors_identify_invalid_log(spark, awkward_dir):
    input_logs = read_logs(spark, awkward_dir)
    with pytest.raises(LogSchemaError, match="device log has no time column"):
        detection.detect(
            input_logs | {"device": input_logs["device"].drop("event_time")}
        )
    with pytest.raises(LogSchemaError, match="auth log has no user column"):
        detection.detect(input_logs | {"auth": input_logs["auth"].drop("user_name")})
    undersized_mail_df = make_table_df(
        spark,
        "mail_log",
        "date_text sender",
        [("2024-11-04", f"user{n}@x") for n in range(9)],
    )
    with pytest.raises(TooFewRowsError, match="but mail has 9"):
        detection.detect(input_logs | {"mail": undersized_mail_df})


def test_upload_job_scores_test_split_of_each_profile(spark, small_dir, tmp_path):
    result = jobs.detect_and_explain_uploads(spark, small_dir, str(tmp_path))
    assert list_outputs(tmp_path) == {"quarantine", *TAGGED_OUTPUTS}
    for source in SOURCES:
        profile_keys = {
            f"{user}|{week}"
            for user, week, *_ in reference_profile(
                read_csv_uploads(small_dir) + read_bundle_members(small_dir)[0], source
            )
        }
        scored_keys = [
            key
            for (key,) in rows_of(
                result.where(f"{source}_ae_err >= 0").select("entity_key")
            )
        ]
        assert (
            len(profile_keys.intersection(scored_keys))
            == len(scored_keys)
            == Shuffle().sizes(len(profile_keys)).test
        )


def test_upload_job_skips_source_with_missing_log(spark, small_dir, tmp_path):
    staging = StagingArea(spark, str(tmp_path / "staging"))
    staging.stage(read_uploads(spark, small_dir))
    files = staging.files().where("log_name IN ('logon', 'file', 'auth')")
    run = detection.detect_and_explain_files(files, str(tmp_path / "output"))
    assert (run.features.sources, run.missing_logs) == (["auth"], ["device", "mail"])


def test_each_timeline_batch_is_partitioned_by_week(spark, tiny_dir, tmp_path):
    _, timeline = (
        logs.event_timeline(spark, tiny_dir, str(tmp_path)) for _ in range(2)
    )
    partition_df = spark.read.parquet(
        str(max(tmp_path.glob("batch=*/week_start=2024-12-02")))
    )
    assert_same_rows(
        partition_df, timeline.where("week_start = '2024-12-02'").drop("week_start")
    )


def test_incremental_scoring_after_failure_matches_full_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    input_logs = read_logs(spark, awkward_dir)
    first_new_week = date(2025, 1, 6)
    full_run_df = routine.score_new_weeks(
        input_logs, first_new_week, str(tmp_path / "at_once")
    )
    new_rows = [
        row
        for row in run_reference_sql("_feature_vectors", awkward_dir)[1]
        if row[2] >= first_new_week
    ]
    assert_same_rows(
        full_run_df.select("source", "entity_key"),
        [(row[0], row[-1]) for row in new_rows],
    )
    assert not full_run_df.where(
        "ae_flag != int(ae_err > threshold) OR abs(iso_raw) >= 0.5"
    ).count()

    state_dir = str(tmp_path / "in_steps")
    routine.score_new_weeks(
        input_logs | {"auth": input_logs["auth"].where("event_time < '2025-01-07'")},
        first_new_week,
        state_dir,
    )
    monkeypatch.setattr(routine, "fit_detectors", stop)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr("weekwatch.storage.files.touch", stop)
        routine.score_new_weeks(input_logs, first_new_week, state_dir)
    for _ in range(2):
        assert sorted(
            rows_of(routine.score_new_weeks(input_logs, first_new_week, state_dir))
        ) == sorted(rows_of(full_run_df))


def test_second_run_reads_only_new_batch(spark, tmp_path):
    def append_and_score(rows: list[tuple]) -> dict:
        batch_df = make_table_df(spark, "auth_log", "user_name event_time", rows)
        batch_df.write.mode("append").parquet(str(tmp_path / "auth_log.parquet"))
        input_logs = read_logs(spark, str(tmp_path), ["auth"])
        scores = routine.score_new_weeks(
            input_logs, date(2025, 1, 6), str(tmp_path / "state")
        )
        return dict(rows_of(scores.selectExpr("entity_key", "z[0]")))

    history = [(f"user{n}", ts("2024-12-02 12:00")) for n in range(20)]
    ann = ("ann", ts("2025-01-06 12:00"))
    bo = ("bo", ts("2025-01-13 12:00"))
    assert append_and_score([*history, ann, bo]) == {
        "ann|2025-01-06": 0,
        "bo|2025-01-13": 0,
    }

    # Corrupt the first batch's data but keep its Parquet footer, so reading any of its rows would fail.
    (first_file,) = (tmp_path / "auth_log.parquet").glob("*.parquet")
    data = first_file.read_bytes()
    file_stat = first_file.stat()
    footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
    first_file.write_bytes(
        data[:4] + b"\xff" * (footer_offset - 4) + data[footer_offset:]
    )
    os.utime(first_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    first_file.with_name(f".{first_file.name}.crc").unlink()
    assert append_and_score([ann, ann]) == {"ann|2025-01-06": 2, "bo|2025-01-13": 0}
    assert len(list(tmp_path.glob("state/scores/*/week=2025-01-13"))) == 1


def test_new_weeks_are_standardized_using_only_history(spark, tmp_path):
    history = [
        (f"user{n}", ts("2024-12-02 12:00"), "ok")
        for n in range(20)
        for _ in range(1 + 2 * (n % 2))
    ]
    auth_df = make_table_df(
        spark,
        "auth_log",
        "user_name event_time status",
        history + [("new", ts("2025-01-06 03:00"), "ok")] * 7,
    )
    (scored,) = routine.score_new_weeks(
        {"auth": auth_df}, date(2025, 1, 6), str(tmp_path)
    ).collect()
    assert (scored.entity_key, scored.z) == (
        "new|2025-01-06",
        [5.0, 5.0, 0.0, 0.0, 7.0, 0.0],
    )


def test_profile_store_recovers_from_failure_and_skips_duplicate_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    november, december, january = split_into_monthly_batches(
        read_logs(spark, awkward_dir)
    )
    store = ProfileStore(spark, str(tmp_path))
    assert store.apply("files-first", {"file": november[1].pop("file")})
    assert store.read().count() == 0
    assert store.apply(*november)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(WeeklyTable, "upsert", stop)
        store.apply(*december)

    store = ProfileStore(spark, str(tmp_path))
    assert [
        store.apply(*batch) for batch in (january, november, december, december)
    ] == [True, False, True, False]
    assert store.applied_deliveries() == [
        "files-first",
        "2024-11",
        "2025-01",
        "2024-12",
    ]
    assert_same_rows(
        store.read(), run_reference_sql("combined_profile", awkward_dir)[1]
    )


def test_batch_merge_does_not_shuffle_stored_rows(
    spark, awkward_dir, tmp_path, monkeypatch, plain_shuffles
):
    def get_scan_shuffle_flags(plan, shuffled: bool = False) -> list[bool]:
        """Return, for each scan of the store, whether its rows are shuffled before the join with the batch."""
        if (node_name := plan.nodeName()).startswith(
            "Scan"
        ) and "weekwatch_" in node_name:
            return [shuffled]
        if "InMemory" in node_name:
            return get_scan_shuffle_flags(plan.relation().cachedPlan())
        children, shuffled = plan.children(), "Exchange" in node_name or (
            shuffled and "Join" not in node_name
        )
        return [
            flag
            for n in range(children.size())
            for flag in get_scan_shuffle_flags(children.apply(n), shuffled)
        ]

    def spy_on_write(write):
        def wrapper(writer, *args):
            shuffle_flags.extend(
                get_scan_shuffle_flags(writer._df._jdf.queryExecution().executedPlan())
            )
            return write(writer, *args)

        return wrapper

    store = ProfileStore(spark, str(tmp_path / "odd [name]"))
    auth_logs = read_logs(spark, awkward_dir, ["auth"])
    shuffle_flags = []
    for batch_id in ("first", "second"):
        store.apply(batch_id, auth_logs)
    for method in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on_write(getattr(DataFrameWriter, method))
        )
    store.apply("third", auth_logs)
    assert shuffle_flags == [False] * 4 and not spark.catalog.listTables(
        pattern="weekwatch_*"
    )
    stored_df = store.read().selectExpr(
        "user_name", "week_start", "auth_events div 3", "auth_success div 3", "uniq_src"
    )
    assert_same_rows(
        stored_df,
        [row[:5] for row in run_reference_sql("auth_profile", awkward_dir)[1]],
    )


def test_each_batch_reads_only_its_own_partition(spark, awkward_dir):
    for batch_id, batch_logs in split_into_monthly_batches(
        read_logs(spark, awkward_dir, ["auth"])
    ):
        paths = rows_of(batch_logs["auth"].selectExpr("_metadata.file_path").distinct())
        assert all(f"delivery={batch_id}-01" in path for (path,) in paths)


def test_log_sizes_are_computed_during_profiling(spark, awkward_dir):
    input_logs = read_logs(spark, awkward_dir, ["logon", "auth", "mail"])
    sizes = materialize_profiles_and_log_sizes(input_logs)[1]
    assert_same_rows(sizes, [(name, df.count()) for name, df in input_logs.items()])
    assert [
        path.rpartition("/")[2] for path in sizes.inputFiles() if awkward_dir in path
    ] == ["logon_log.parquet"]
