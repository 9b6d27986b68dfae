"""Test that streaming jobs recover from worst-case failures and produce the same rows as a batch run."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    ts,
    rows_of,
    run_reference_sql,
    make_table_df,
)
from weekwatch.catalog import SOURCE_LOGS
from weekwatch.functions.times import entity_key
from weekwatch.queries import jobs as batch_jobs
from weekwatch.queries import streams, uploads
from weekwatch.sources.tables import table_path
from weekwatch.storage import files
from weekwatch.streaming import ingest, jobs
from weekwatch.streaming.replay import replay
from weekwatch.streaming.runner import StreamSettings, read_stream

SETTINGS = StreamSettings(state_partitions=2)


def run_with_simulated_crash(spark, data_dir, tmp_path, monkeypatch, tables, start_job):
    """Stream each table in three runs, crashing the second either just after it commits its output or mid-batch."""
    commit = files.touch

    def start_with_mid_batch_failure(log, *args):
        return start_job(
            log.filter("assert_true(event_id % 50 != 0, 'stopped') IS NULL"), *args
        )

    def commit_then_fail(*args):
        commit(*args)
        raise RuntimeError("stopped")

    def write_part_and_run(part: int, start_job=start_job):
        for table in tables:
            rows = pq.read_table(table_path(data_dir, table))
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                tmp_path / table / f"{part}.parquet",
            )
        input_streams = [
            read_stream(spark, tmp_path / table, table) for table in tables
        ]
        return start_job(*input_streams, str(tmp_path / "state"), SETTINGS).finish()

    write_part_and_run(0)
    if start_job is jobs.drop_redeliveries:
        with pytest.raises(StreamingQueryException, match="stopped"):
            write_part_and_run(1, start_with_mid_batch_failure)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(files, "touch", commit_then_fail)
            write_part_and_run(1)
    return write_part_and_run(2)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.mail_profile, "mail_log"),
        (jobs.auth_alerts, "auth_log"),
        (jobs.spray_sources, "auth_log"),
        (jobs.drop_redeliveries, "auth_log"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job, table
):
    result = run_with_simulated_crash(
        spark, awkward_dir, tmp_path, monkeypatch, [table], job
    )
    assert_same_rows(
        result, run_reference_sql(f"stream_{job.__name__}", awkward_dir)[1]
    )


def test_host_profile_restarts_with_three_input_streams(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def start_job(logon, file, device, state_dir, settings):
        return jobs.host_profile(
            {"logon": logon, "file": file, "device": device}, state_dir, settings
        )

    tables = [f"{name}_log" for name in SOURCE_LOGS["host"]]
    result = run_with_simulated_crash(
        spark, awkward_dir, tmp_path, monkeypatch, tables, start_job
    )
    assert_same_rows(result, run_reference_sql("host_profile", awkward_dir)[1])


def test_upload_ingest_restarts_and_quarantines_invalid_records(
    spark, small_dir, tmp_path, monkeypatch
):
    summary = run_with_simulated_crash(
        spark, small_dir, tmp_path, monkeypatch, ["csv_uploads"], ingest.ingest_uploads
    )
    audit = uploads.upload_record_audit(spark, small_dir)
    assert_same_rows(
        summary.groupBy("log_name").sum("records"),
        audit.groupBy("log_name").sum("usable"),
    )
    quarantine = ingest.IngestedLogs(spark, str(tmp_path / "state")).quarantine.read()
    assert_same_rows(
        quarantine, uploads.upload_quarantine(spark, small_dir).filter("kind = 'csv'")
    )


def test_alert_is_raised_updated_and_withdrawn(spark, tmp_path):
    def ingest_and_get_alert_rates(*statuses: str) -> list[tuple]:
        attempts = [("ann", ts("2024-11-04 12:00"), status) for status in statuses]
        make_table_df(
            spark, "auth_log", "user_name event_time status", attempts
        ).write.mode("append").parquet(str(tmp_path / "in"))
        job = jobs.auth_alerts(
            read_stream(spark, tmp_path / "in", "auth_log"),
            str(tmp_path / "state"),
            SETTINGS,
        )
        return rows_of(job.finish().select("success_rate"))

    assert ingest_and_get_alert_rates("Fail") == [(0.0,)]
    assert ingest_and_get_alert_rates("OK") == [(0.5,)]
    assert ingest_and_get_alert_rates("OK", "OK") == []
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_replay_produces_multiple_micro_batches(spark, tiny_dir, tmp_path):
    job = jobs.drop_redeliveries(
        replay(spark, tiny_dir, "auth_log"), str(tmp_path), SETTINGS
    )
    job.finish()
    assert sum(progress.numInputRows > 0 for progress in job.query.recentProgress) == 3


def test_streaming_scores_match_batch_scores(spark, awkward_dir):
    score_cols = ["ae_err", "threshold", "ae_flag", "iso_raw"]
    stream_df = streams.stream_auth_scoring(spark, awkward_dir)
    batch_df = batch_jobs.score_new_weeks(spark, awkward_dir).filter("source = 'auth'")
    assert sorted(rows_of(stream_df.select(entity_key(), *score_cols))) == sorted(
        rows_of(batch_df.select("entity_key", *score_cols))
    )
    profile = run_reference_sql("auth_profile", awkward_dir)[1]
    assert_same_rows(
        stream_df.drop(*score_cols),
        [row for row in profile if row[1] >= batch_jobs.FIRST_NEW_WEEK],
    )
