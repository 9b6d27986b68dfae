"""Tests for incremental ingestion of nightly exports. All file contents, including corrupt ones, are synthetic."""

import json
import os

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, ts, rows_of, make_table_df
from tests.test_folders import write_files
from tests.test_jobs import stop
from weekwatch.cli import main
from weekwatch.plans import routine
from weekwatch.storage.exports import LATEST_MANIFEST


def make_weekly_auth_csv(day: str, num_users: int = 20) -> str:
    return "user,time\n" + "".join(
        f"user{n},{day} 12:00:00\n" * (1 + n % 3) for n in range(num_users)
    )


def corrupt_file_preserving_metadata(path) -> None:
    """Corrupt a file while preserving its size and timestamps, so that any reread is detectable."""
    file_stat = path.stat()
    path.write_bytes(b"\xff" * file_stat.st_size)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_second_score_run_reads_only_new_files(spark, tmp_path):
    def run_scoring() -> dict:
        assert (
            main(
                [
                    "score",
                    str(input_dir),
                    str(state_dir),
                    "--first-new-week",
                    "2025-01-06",
                    "--trees",
                    "5",
                ]
            )
            == 0
        )
        return dict(
            rows_of(
                routine.open_score_table(spark, str(state_dir / "scores"))
                .read()
                .selectExpr("entity_key", "z[0]")
            )
        )

    input_dir = tmp_path / "in"
    state_dir = tmp_path / "state"
    write_files(
        input_dir,
        {
            "1_auth.csv": make_weekly_auth_csv("2024-12-02")
            + "ann,2025-01-06\nbo,2025-01-13\n"
        },
    )
    before = run_scoring()
    corrupt_file_preserving_metadata(input_dir / "1_auth.csv")
    write_files(input_dir, {"2_auth.csv": "user,time\nann,2025-01-07\n"})
    after = run_scoring()
    assert (
        after["ann|2025-01-06"]
        > before["ann|2025-01-06"]
        == before["bo|2025-01-13"]
        == after["bo|2025-01-13"]
    )
    assert len(list(state_dir.glob("scores/*/week=2025-01-13"))) == 1


def test_rescoring_corrected_log_removes_stale_scores(spark, tmp_path):
    history = [(f"user{n}", ts("2024-12-02 12:00")) for n in range(20)]
    for users in (["ann", "bo"], ["bo", "cy"]):
        auth_df = make_table_df(
            spark,
            "auth_log",
            "user_name event_time",
            history + [(u, ts("2025-01-06")) for u in users],
        )
        scores = routine.score_new_weeks(
            {"auth": auth_df}, ts("2025-01-06").date(), str(tmp_path)
        )
        assert_same_rows(
            scores.select("entity_key"), [(f"{user}|2025-01-06",) for user in users]
        )


def test_describe_reports_timestamp_formats_and_column_types(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "auth.csv": make_weekly_auth_csv("13/11/2024"),
            "sites.csv": "site,seats\nnorth,9\n",
        },
    )
    assert main(["describe", input_dir, str(tmp_path)]) == 0
    manifest = json.loads((tmp_path / LATEST_MANIFEST).read_text())
    reports = {
        name: pd.concat(map(pd.read_csv, (tmp_path / path).glob("*.csv")))
        for name, path in manifest.items()
    }
    assert (
        list(reports["time_forms"].pattern) == ["d/M/yyyy H:mm:ss"]
        and reports["quarantine"].empty
    )
    assert (
        reports["column_types"].set_index("column_name").column_type["seats"]
        == "bigint"
    )
