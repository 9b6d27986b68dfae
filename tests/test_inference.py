"""Tests for inferring columns, types and timestamp formats from files. All file contents are synthetic."""

import csv
import io
import random
import re

import pytest

from tests.awkward import write_table
from tests.helpers import RECEIVED_AT, assert_same_rows, ts, rows_of, make_zip
from tests.plain_csv import infer_and_cast_column, parse_csv_table
from tests.plain_uploads import read_bundle_members, read_csv_uploads
from tests.test_folders import write_files
from tests.test_uploads import make_csv_uploads, random_file
from weekwatch.queries.uploads import infer_column_types
from weekwatch.sources.bundles import is_csv
from weekwatch.sources.csv_scan import scan_csv, to_typed_records
from weekwatch.sources.records import parse_csv_records
from weekwatch.sources.uploads import unpack_uploads

COLUMNS = {
    "count": ["07", "7", " +7 ", "-0", "0", "NA"],
    "huge": ["9223372036854775807", "9223372036854775808", "1", "", "", ""],
    "rate": ["-.5", "2.", "1e9", "2", "-0.0", "0"],
    "flag": ["TRUE", " true", "False", "", "null", "true"],
    "seen at": [
        "2024-11-04",
        "11/4/2024 0:00:00",
        "Sun, 9 Mar 2025 02:30:00 -0800",
        "",
        "",
        "2024-11-04T01:02:03.5Z",
    ],
    "odd.`name`": ["1", "true", " ", "NA ", 'say "hi", bo', "é機😀\\"],
    "almost": ["1", "1d", "Infinity", "0x1", "٣", "1_0"],
    "nothing": ["", "", "NaN", "", "", ""],
    "Count": ["#1", "2024-02-30", "x", "x", "x ", "X"],
}


def to_csv_text(rows, line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


TYPED_CSV = to_csv_text(
    [COLUMNS, *zip(*COLUMNS.values(), strict=True), ["8"], []], "\r\n"
)


def expected_typed_rows(text: str) -> list[tuple]:
    columns = zip(*parse_csv_table(text.encode())[1], strict=True)
    return list(
        zip(
            *(infer_and_cast_column(list(column))[1] for column in columns), strict=True
        )
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def mixed_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("typed")
    rng = random.Random(1)
    csv_files = [
        *(random_file(rng) for _ in range(80)),
        *[("Any.CSV", TYPED_CSV)] * 2,
        ("a.txt", TYPED_CSV),
        ("empty.csv", ""),
    ]
    members = {
        "x.csv": TYPED_CSV,
        "h.csv": "a,,a",
        "latin.csv": b"a\n\xe9",
        "in.zip": make_zip({"y.csv": "a"}),
    }
    archives = [make_zip(members), b""]
    write_table(
        folder,
        "csv_uploads",
        [(upload_id, *file, RECEIVED_AT) for upload_id, file in enumerate(csv_files)],
    )
    write_table(
        folder,
        "zip_uploads",
        [
            (upload_id, "b.csv", payload, RECEIVED_AT)
            for upload_id, payload in enumerate(archives)
        ],
    )
    return str(folder)


@pytest.mark.parametrize("tables", ["small_dir", "mixed_dir", "empty_dir"])
def test_inferred_column_types_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for file in read_csv_uploads(data_dir) + read_bundle_members(data_dir)[0]:
        if (
            is_csv(file.name)
            and file.content.decode(errors="replace").encode() == file.content
        ):
            headers, records = parse_csv_table(file.content)
            for position, header in enumerate(headers):
                column_type, values = infer_and_cast_column(
                    [record[position] for record in records]
                )
                counts = (
                    len(values) - values.count(None),
                    values.count(None),
                    len(set(values) - {None}),
                )
                expected.append(
                    (
                        file.kind,
                        file.upload_id,
                        file.name,
                        position + 1,
                        header,
                        column_type,
                        *counts,
                    )
                )
    assert_same_rows(infer_column_types(spark, data_dir), expected)


def test_upload_records_are_cast_to_inferred_types(spark):
    records = parse_csv_records(
        unpack_uploads(
            make_csv_uploads(spark, [("any.csv", TYPED_CSV)]),
            piece_bytes=50,
            parsed=is_csv,
        )
    )
    assert_same_rows(to_typed_records(records), expected_typed_rows(TYPED_CSV))
    subset_df = to_typed_records(records, columns=["rate", "seen at"], limit=2)
    assert (
        subset_df.dtypes == [("rate", "double"), ("seen at", "timestamp_ntz")]
        and subset_df.count() == 2
    )


@pytest.mark.parametrize(
    "tail", ['1,"cut\n9\n', '1,2,3,true,,"two\nlines"\n', "1," * 12 + "\n"]
)
def test_byte_range_scan_matches_reference(spark, tmp_path, tail):
    folder = write_files(
        tmp_path, {"export.txt": TYPED_CSV + tail, ".hidden": "a\n1\n"}
    )
    assert_same_rows(scan_csv(spark, folder), expected_typed_rows(TYPED_CSV + tail))


def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    df = scan_csv(
        spark,
        write_files(
            tmp_path,
            {"a.csv": "id,x,x\n1,2,3\n", "b.csv": "x,id,y\n.5,4,yes\nid,x,x\n"},
        ),
    )
    assert df.columns == ["id", "x", "y", "x_2"]
    assert_same_rows(
        df, [("1", "2", None, 3), ("4", ".5", "yes", None), ("x", "id", "x", None)]
    )


TIMESTAMP_COLUMNS = {
    "iso": [
        "2024-11-04 09:15:02",
        "2025-03-09 02:30:00",
        "2024-02-30 00:00:00",
        "2024-11-05T10:00:00Z",
        "",
    ],
    "minutes": ["2024-11-04 09:15", "2024-11-04 09:16", "2024-11-04 09:15:02"],
    "slashes": ["2024/11/04 09:15:02"],
    "month_first": ["11/04/2024 09:15:02", "11/13/2024 9:00:00"],
    "day_first": [
        "04/11/2024 09:15:02",
        "13/11/2024 09:00:00",
        "14/11/2024 09:00:00",
        "11/15/2024 09:00:00",
    ],
    "either": ["04/11/2024 09:15:02", "01/01/2001 00:00:00"],
    "same_both_ways": ["01/01/2001 00:00:00", "12/12/2024 12:00:00"],
    "names": [
        "Nov 04, 2024 12:15:02 AM",
        "NOV 4, 2024 12:15:02 pm",
        "Nix 04, 2024 01:00:00 AM",
    ],
    "dots": ["4.11.2024 09:15"],
    "junk": ["soon", "150885"],
    "none": [],
}


@pytest.fixture(scope="module")
def timed_folder(tmp_path_factory) -> str:
    files = {
        f"{name}/auth.csv": to_csv_text(
            [("time", "user"), *((t, name) for t in values)]
        )
        for name, values in TIMESTAMP_COLUMNS.items()
    }
    files["b.zip"] = make_zip({"day_first/auth.csv": files.pop("day_first/auth.csv")})
    files["emails.csv"] = "date,from\n4/11/2024 9:15:02,ann\n13/11/2024 9:15:02,bo\n"
    return write_files(tmp_path_factory.mktemp("timed"), files)
