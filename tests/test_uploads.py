"""Tests for the upload readers. All file contents, including the corrupted ones, are synthetic."""

import csv
import io
import random
import zipfile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.awkward import write_table
from tests.helpers import (
    RECEIVED_AT,
    assert_same_rows,
    rows_of,
    make_table_df,
    make_zip,
)
from tests.plain_csv import parse_csv_records
from tests.plain_uploads import read_bundle_members, read_csv_uploads, reference_profile
from weekwatch.catalog import EVENT_TYPES, LOGS, SOURCE_LOGS, SOURCES
from weekwatch.plans.staging import StagingArea
from weekwatch.queries import streams, uploads
from weekwatch.queries.registry import QUERIES
from weekwatch.sources.bundles import split_into_chunks
from weekwatch.sources.tables import read_uploads
from weekwatch.sources.uploads import (
    Uploads,
    parse_upload_entries,
    unpack_uploads,
    select_upload_records,
)

AUTH_CSV = "time,user\n2024-11-04 09:00:00,ann\n"
TIMES = [
    "2024-11-04 06:00:00",
    "11/12/2024 9:15:02",
    "Mon, 4 Nov 2024 22:15:02 -0800 (PST)",
    "2024-11-04",
    "junk",
    "",
]
VALUES = [
    "ann",
    "ann",
    "bo@x",
    " ann ",
    "",
    "NA",
    "n/a ",
    "1",
    "0",
    "TRUE",
    "ok",
    "-5",
    "12 kB",
    "Logon",
    "write",
    "Mount",
]
VALUES += [
    "a,b",
    'say "quit"',
    '"',
    '""',
    "two\nlines",
    "two\r\n\r\nlines",
    "back\\",
    '\\"',
    "é機😀",
    "\ufeffmark",
    "<NA>",
]


def random_file(rng: random.Random) -> tuple[str, str]:
    log = rng.choice(list(LOGS.values()))
    aliases = [name for names in log.fields.values() for name in names]
    headers = [rng.choice(names) for names in log.fields.values() if rng.random() < 0.8]
    headers += rng.choices(
        [*aliases, "other", "User", " time", "a,\nb"], k=rng.randrange(3)
    )
    rng.shuffle(headers)
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(headers)
    values = VALUES if rng.random() < 0.7 else VALUES[:16]
    for _ in range(rng.choice([0, 3, 25])):
        record = [
            rng.choice(TIMES if header in log.fields["event_time"] else values)
            for header in headers
        ]
        writer.writerow(
            rng.choice([record] * 6 + [record[:-1], record[:1], [], [*record, ""]])
        )
    body = (
        buffer.getvalue()
        if rng.random() < 0.5
        else buffer.getvalue().removesuffix(line_ending)
    )
    name = rng.choice(
        [log.file_suffix] * 5
        + [f"a/Bü {log.file_suffix.upper()}", f"{log.file_suffix}.bak"]
    )
    return name, rng.choice(["", "\ufeff"]) + body


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory) -> str:
    upload_dir = tmp_path_factory.mktemp("uploads")
    rng = random.Random(3)
    csv_files = [random_file(rng) for _ in range(300)] + [
        ("auth.csv", ""),
        ("auth.csv", "\n" + AUTH_CSV),
    ]
    bundles = [
        make_zip(
            {
                f"{n}/{name}": text
                for n, (name, text) in enumerate(rng.sample(csv_files, 6))
            }
        )
        for _ in range(20)
    ]
    bundles += [
        b"",
        b"no archive",
        bundles[0][:200],
        make_zip({}),
        make_zip({"d/": "", "in.zip": bundles[1], "auth.csv": b"\xff"}),
    ]
    write_table(
        upload_dir,
        "csv_uploads",
        [(upload_id, *file, RECEIVED_AT) for upload_id, file in enumerate(csv_files)],
    )
    write_table(
        upload_dir,
        "zip_uploads",
        [
            (upload_id, "auth.csv", payload, RECEIVED_AT)
            for upload_id, payload in enumerate(bundles)
        ],
    )
    return str(upload_dir)


@pytest.fixture(params=["small_dir", "random_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_csv_uploads(spark, files) -> Uploads:
    return Uploads(
        loose=make_table_df(spark, "csv_uploads", "file_name csv_text", files)
    )


def collect_records(files, columns) -> list[tuple]:
    return [
        tuple(record[column] for column in columns)
        for file in files
        for record in file.records()
    ]


def test_header_check(spark, data_dir):
    assert_same_rows(
        uploads.upload_header_check(spark, data_dir),
        [file.header_check() for file in read_csv_uploads(data_dir)],
    )


@pytest.mark.parametrize("source", SOURCES)
def test_csv_upload_records(spark, data_dir, source):
    result = QUERIES[f"read_{source}_csvs"](spark, data_dir)
    files = [
        file
        for file in read_csv_uploads(data_dir)
        if file.log_name in SOURCE_LOGS[source]
    ]
    assert_same_rows(result, collect_records(files, result.columns))


def test_bundle_records(spark, data_dir):
    result = uploads.read_zip_bundles(spark, data_dir)
    assert_same_rows(
        result, collect_records(read_bundle_members(data_dir)[0], result.columns)
    )


def test_record_audit(spark, data_dir):
    expected = [file.audit() for file in read_csv_uploads(data_dir) if file.accepted]
    assert_same_rows(uploads.upload_record_audit(spark, data_dir), expected)


@pytest.mark.parametrize("source", SOURCES)
def test_profiles(spark, data_dir, source):
    expected = reference_profile(
        read_csv_uploads(data_dir) + read_bundle_members(data_dir)[0], source
    )
    assert_same_rows(QUERIES[f"upload_{source}_profile"](spark, data_dir), expected)


def test_staging_lists_every_file(spark, data_dir):
    members, corrupt_bundles = read_bundle_members(data_dir)
    expected = [
        (
            file.kind,
            file.upload_id,
            file.name,
            file.log_name,
            "staged" if file.log else "ignored",
            len(file.content),
        )
        for file in read_csv_uploads(data_dir) + members
    ]
    expected += [("zip", *bundle, None, "damaged", None) for bundle in corrupt_bundles]
    assert_same_rows(uploads.stage_uploads(spark, data_dir), expected)


def test_quarantine_contains_all_rejected_files_and_records(spark, data_dir):
    members, corrupt_bundles = read_bundle_members(data_dir)
    rejected_count = sum(
        len(file.lines) - file.audit()[-1] if file.accepted else 1
        for file in read_csv_uploads(data_dir) + members
    )
    assert uploads.upload_quarantine(spark, data_dir).count() == rejected_count + len(
        corrupt_bundles
    )


def test_streaming_ingest_stores_valid_records(spark, data_dir):
    rows_by_log_week = {}
    for log_name, upload_id, user, event_time in collect_records(
        read_csv_uploads(data_dir), ["log_name", "upload_id", "user_name", "event_time"]
    ):
        if user is not None and event_time:
            week_start = event_time.date().fromisocalendar(
                *event_time.isocalendar()[:2], 1
            )
            rows_by_log_week.setdefault((log_name, week_start), []).append(
                (upload_id, user)
            )
    expected = [
        (*key, len(rows), *(len(set(values)) for values in zip(*rows, strict=True)))
        for key, rows in rows_by_log_week.items()
    ]
    assert_same_rows(streams.stream_upload_ingest(spark, data_dir), expected)


def test_chunking_files_preserves_records(spark, random_dir):
    files = unpack_uploads(read_uploads(spark, random_dir), piece_bytes=100)
    assert files.filter("piece > 3").count()
    columns = ["upload_id", "log_name", *EVENT_TYPES]
    expected = collect_records(
        read_csv_uploads(random_dir) + read_bundle_members(random_dir)[0], columns
    )
    assert_same_rows(
        select_upload_records(parse_upload_entries(files), columns=columns), expected
    )


def test_highly_compressed_bundle_is_split_across_partitions(spark):
    bundles = make_table_df(
        spark,
        "zip_uploads",
        "file_name payload",
        [("b.zip", make_zip({"auth.csv": AUTH_CSV * 30_000}))],
    )
    files = unpack_uploads(Uploads(bundles=bundles), piece_bytes=50_000)
    assert files.selectExpr("spark_partition_id()").distinct().count() > 4


@given(st.text(alphabet='a,"\n', max_size=60), st.integers(1, 20))
def test_chunks_end_on_record_boundaries(text, chunk_bytes):
    def parse_bytes(content: bytes) -> list[tuple]:
        return parse_csv_records(content.decode())

    chunks = list(split_into_chunks(io.BytesIO(text.encode()), chunk_bytes))
    assert b"".join(chunks) == text.encode()
    assert [record for chunk in chunks for record in parse_bytes(chunk)] == parse_bytes(
        text.encode()
    )


def test_corrupt_bundles_do_not_fail_job(spark):
    rng, payloads = random.Random(5), []
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = make_zip(
            {"ü/auth.csv": AUTH_CSV, "d/": "", "logon.csv": AUTH_CSV}, compression
        )
        for _ in range(1_500):
            payload = bytearray(valid_zip)
            payload[rng.randrange(len(payload))] = rng.randrange(256)
            payloads.append(("b.zip", bytes(payload)))
    files = unpack_uploads(
        Uploads(
            bundles=make_table_df(spark, "zip_uploads", "file_name payload", payloads)
        )
    )
    assert files.filter("defect = 'damaged'").count() > 1_000
    assert rows_of(
        select_upload_records(
            parse_upload_entries(files), columns=["user_name"]
        ).distinct()
    ) == [("ann",)]


def test_long_email_body_is_not_truncated(spark):
    body = 'a "line", then\r\n' * 100_000
    text = 'date,from,body\n2024-11-04,ann@x,"' + body.replace('"', '""') + '"\n'
    records = select_upload_records(
        parse_upload_entries(
            unpack_uploads(make_csv_uploads(spark, [("emails.csv", text)]))
        ),
        columns=["body"],
    )
    assert rows_of(records) == [(body,)]


def test_unclosed_quote_does_not_affect_other_files(spark):
    files = [
        ("auth.csv", 'time,user\n2024-11-04,"open\n2024-11-05,bo\n'),
        ("auth.csv", AUTH_CSV),
    ]
    records = select_upload_records(
        parse_upload_entries(unpack_uploads(make_csv_uploads(spark, files))),
        columns=["upload_id", "user_name"],
    )
    assert rows_of(records.filter("upload_id = 1")) == [(1, "ann")]


def test_staging_preserves_file_contents_and_is_idempotent(spark, tmp_path):
    texts = ["\ufeff" + AUTH_CSV, AUTH_CSV.replace("\n", "\r\n"), AUTH_CSV * 150_000]
    bundles = make_table_df(
        spark,
        "zip_uploads",
        "file_name payload",
        [("b", make_zip({"auth.csv": AUTH_CSV, "x.txt": "x"}))],
    )
    staging = StagingArea(spark, str(tmp_path))
    for count in (1, 3, 3):
        staging.stage(
            make_csv_uploads(
                spark, [("auth.csv", text) for text in texts[:count]]
            )._replace(bundles=bundles)
        )
    assert staging.manifest().count() == 5

    staged_contents = {}
    for row in (
        staging.files()
        .filter("log_name = 'auth'")
        .orderBy("kind", "upload_id", "piece")
        .collect()
    ):
        staged_contents[row.kind, row.upload_id] = (
            staged_contents.get((row.kind, row.upload_id), b"") + row.content
        )
    assert list(staged_contents.values()) == [
        text.encode() for text in (*texts, AUTH_CSV)
    ]
    assert list(tmp_path.glob("batch=*/log_name=auth"))
