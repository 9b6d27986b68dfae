"""Tests for file-based logs and uploads and the CLI commands that read them. All file contents are synthetic."""

import random
import zipfile

import pytest

from tests.helpers import assert_same_rows, ts, rows_of, make_table_df, make_zip
from tests.plain_uploads import read_csv_uploads
from tests.test_uploads import AUTH_CSV, random_file
from weekwatch.cli import main
from weekwatch.operators.profiles import profile_of_logs
from weekwatch.session import small_table
from weekwatch.sources.events import to_log_events
from weekwatch.sources.folders import list_files, read_parts, scan_files
from weekwatch.sources.tables import read_table
from weekwatch.sources.uploads import Uploads, parse_upload_entries, unpack_uploads
from weekwatch.storage.exports import export_path


def write_files(folder, files: dict) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def unpack_from_folder_and_tables(
    spark, folder, csv_files: dict, bundles: dict, piece_bytes: int
) -> list:
    """Unpack the same uploads from a folder and from the CSV and ZIP upload tables, and return both results."""
    parts = scan_files(
        spark, list_files(spark, write_files(folder, csv_files | bundles)), piece_bytes
    )
    table_uploads = Uploads(
        make_table_df(spark, "csv_uploads", "file_name csv_text", csv_files.items()),
        make_table_df(spark, "zip_uploads", "file_name payload", bundles.items()),
    )
    return [
        unpack_uploads(uploads, piece_bytes=piece_bytes)
        for uploads in (Uploads(linked=parts), table_uploads)
    ]


def test_to_log_events_resolves_column_aliases_and_casts_types(spark):
    mail = small_table(
        spark, [("junk", "2024-11-04", "Al Bo <a@x>")], "a string, b string, c string"
    ).toDF("Date", "date", "from")
    assert rows_of(
        to_log_events(mail, "mail").select("user_name", "event_time", "missing_fields")
    ) == [("Al", ts("2024-11-04"), ["body", "subject", "to"])]
    auth = spark.sql(
        "SELECT 7 AS account, DATE '2024-11-04' AS time, 'PC' AS computer, false AS success, 'ok' AS status"
    )
    assert rows_of(
        to_log_events(auth, "auth").select(
            "user_name", "event_time", "src_host", "success"
        )
    ) == [("7", ts("2024-11-04"), "PC", 0)]


@pytest.mark.parametrize("piece_bytes", [61, 1 << 20])
def test_folder_and_tables_produce_same_records_and_quarantine(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(7)
    csv_files = {
        f"{index}/{name}": text
        for index, (name, text) in enumerate(random_file(rng) for _ in range(220))
    }
    csv_files |= dict.fromkeys(
        [
            "_2024_auth.csv",
            "_north/auth.csv",
            ".hidden/auth.csv",
            "x/part-north-auth.csv",
        ],
        AUTH_CSV,
    )
    csv_files |= {
        "empty_logon.csv": "",
        "bü ro%20[1]/auth.csv": 'time,user\n2024-11-04,"a\nn"\n2024-11-04,bo,,extra\n',
    }
    bundles = {
        f"week{index}.dat": make_zip(dict(rng.sample(sorted(csv_files.items()), 9)))
        for index in range(4)
    }
    bundles |= {"cut.dat": bundles["week0.dat"][:-30], "no.ZIP": b""}
    bundles["bad.zip"] = make_zip({"auth.csv": b"\xff", "d/": ""})
    uncompressed_zip = make_zip(
        {"auth.csv": AUTH_CSV * 99, "z.txt": "sum"}, zipfile.ZIP_STORED
    )
    bundles["flipped.zip"] = uncompressed_zip.replace(b"sum", b"SUM")

    from_folder, from_tables = unpack_from_folder_and_tables(
        spark, tmp_path / "in box", csv_files, bundles, piece_bytes
    )
    assert_same_rows(
        *(
            parse_upload_entries(files).drop("upload_id")
            for files in (from_folder, from_tables)
        )
    )
    metadata_columns = ["kind", "file_name", "size_bytes", "defect"]
    assert_same_rows(
        *(
            files.filter("piece = 0").select(metadata_columns)
            for files in (from_folder, from_tables)
        )
    )


def test_large_bundle_is_unpacked_by_multiple_tasks(spark, tmp_path):
    bundle = make_zip(
        {f"{index}/auth.csv": AUTH_CSV * 50 for index in range(40)}, zipfile.ZIP_STORED
    )
    parts = scan_files(
        spark,
        list_files(spark, write_files(tmp_path, {"all.bin": bundle})),
        piece_bytes=200,
    )
    assert (
        read_parts(parts, ["auth"], 200)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )


def test_file_with_oversized_record_is_quarantined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("weekwatch.sources.bundles.LONGEST_RECORD", 500)
    csv_files = {
        "auth.csv": f'{AUTH_CSV}2024-11-04,"{AUTH_CSV * 50}"\n{AUTH_CSV}',
        "logon.csv": AUTH_CSV + "x" * 2_000,
    }
    for files in unpack_from_folder_and_tables(
        spark, tmp_path, csv_files, {"b.zip": make_zip(csv_files)}, piece_bytes=100
    ):
        assert_same_rows(
            parse_upload_entries(files).select("problem"), [("record_too_long",)] * 4
        )


def test_cli_batch_jobs(spark, tiny_dir, tmp_path, capsys):
    assert (
        main(
            [
                "detect",
                tiny_dir,
                f"{tmp_path}/out",
                "--aligned",
                "--epochs",
                "2",
                "--trees",
                "30",
            ]
        )
        == 0
    )
    assert "top_tagged_anomalies" in capsys.readouterr().out
    assert (
        main(["score", tiny_dir, f"{tmp_path}/state", "--first-new-week", "2025-01-06"])
        == 0
    )
    assert (
        main(["update-profiles", tiny_dir, f"{tmp_path}/store", "--delivery", "all"])
        == 0
    )
    assert (
        main(["query", "device_weekly", tiny_dir, "--output", f"{tmp_path}/weekly"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/weekly").count()
    assert main(["detect", tiny_dir, f"{tmp_path}/out", "--limit", "5"]) == 1

    read_table(spark, tiny_dir, "auth_log").write.parquet(
        f"{tmp_path}/landing/auth_log"
    )
    assert (
        main(
            [
                "stream",
                "auth-scoring",
                f"{tmp_path}/landing",
                f"{tmp_path}/live",
                "--models",
                f"{tmp_path}/state/models",
            ]
        )
        == 0
    )
    assert "iso_raw" in capsys.readouterr().out


def test_cli_upload_jobs(spark, tiny_dir, tmp_path):
    files = {
        f"{file.upload_id}/{file.name}": file.content
        for file in read_csv_uploads(tiny_dir)
    }
    inbox = write_files(
        tmp_path / "inbox", files | {"bundle": make_zip({"auth.csv": AUTH_CSV})}
    )
    assert main(["stage", inbox, f"{tmp_path}/staging"]) == 0
    mappings = []
    for command in ("detect-uploads", "detect"):
        assert main([command, inbox, f"{tmp_path}/{command}"]) == 0
        assert (tmp_path / command / "quarantine").exists()
        mapping_path = export_path(spark, f"{tmp_path}/{command}", "attack_mapping")
        mappings.append(rows_of(spark.read.csv(mapping_path, header=True)))
    assert mappings[0]
    assert_same_rows(*mappings)
