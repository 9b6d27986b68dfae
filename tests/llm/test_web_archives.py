"""Tests for WACZ web archives: round trips and packages written by the standard library. All pages are synthetic."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.helpers import assert_same_rows, make_zip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    run_sql,
    with_extra_columns,
    write_pages,
)
from weekwatch.llm import queries, zip_directory
from weekwatch.llm.web_archives import (
    resolve_revisits,
    package_index,
    read_records,
    write_packages,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTML_SAMPLES = [
    *EDGE_CASE_TEXTS,
    "b" * 99,
    "é" * 50,
    "x\r\n\r\nWARC/1.1\r\n\r\n" * 9,
    random_text(0, 300_000),
]
EDGE_CASE_PAGES = [
    (page_id, f"http://a.test/{page_id}", html)
    for page_id, html in enumerate(HTML_SAMPLES * 2)
]
EDGE_CASE_PAGES += [
    (None, None, "é" * 50),
    (None, "", "c" * 100),
    (-1, "a b\r\nWARC-Type: x", "d" * 100),
] * 2


def make_warc_record(record_id: int) -> bytes:
    block = (
        b"HTTP/1.0 404 Gone\r\nServer: x\r\n\r\n"
        + random_text(record_id, 9_000 * record_id).encode()
    )
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n u%d\r\nContent-Type: application/http\r\n"
        % record_id
    )
    return header + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 500, 10])
@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_reads_members_written_by_zipfile(monkeypatch, zip64_from, method):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a/é.txt": b"\0" * 3_000_000, "empty": b"", "b": b"PK\5\6" * 50}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as package:
        package.comment = b"PK\5\6" + b"?" * 40
        for name, content in contents.items():
            package.writestr(name, content)
    assert (b"PK\6\6" in buffer.getvalue()) == (zip64_from <= 500)
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.read_directory(file)
    assert {
        member.name: b"".join(zip_directory.read_member(file, member))
        for member in members
    } == contents


def test_pages_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("weekwatch.llm.web_archives.MEMBER_RECORDS", 4)
    output_dir = tmp_path / "a b%20[c]"
    pages = with_extra_columns(
        make_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), "payload digest first original"
    )
    assert write_packages(pages, str(output_dir)) == 3
    records = resolve_revisits(
        read_records(package_index(spark, str(output_dir))).drop("headers")
    )
    restored = records.selectExpr(
        "page_id", "string(coalesce(original.payload, payload))"
    )
    assert_same_rows(
        restored, [(page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES]
    )
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data-1.warc.gz")).startswith(
                b"WARC/1.1\r\nWARC-Type: re"
            )
    with pytest.raises(FileExistsError):
        write_packages(pages, str(output_dir))


def test_reads_third_party_packages_with_and_without_indexes(spark, tmp_path):
    records = [make_warc_record(record_id) for record_id in range(6)]
    spans = [
        {"offset": "0", "length": str(len(records[0]))},
        {"offset": len(records[0]), "length": len(records[1])},
    ]
    cdx_lines = [
        f"k 2020 {json.dumps({'url': f'u{n}', 'filename': 'a.warc'} | span)}\n"
        for n, span in enumerate(spans)
    ]
    members = {
        "archive/a.warc": b"".join(records[:2]),
        "archive/b.warc": b"".join(records[2:4]),
        "archive/c.warc.gz": b"".join(map(gzip.compress, records[4:])),
        "indexes/index.cdx.gz": b"".join(
            gzip.compress(line.encode()) for line in cdx_lines
        ),
    }
    (tmp_path / "crawl.wacz").write_bytes(make_zip(members, zipfile.ZIP_STORED))
    index = package_index(spark, str(tmp_path))
    expected = [
        (f"u{record_id}", 404, random_text(record_id, 9_000 * record_id).encode())
        for record_id in range(6)
    ]
    assert_same_rows(
        read_records(index).select("url", "http_status", "payload"), expected
    )
    assert_same_rows(read_records(index.filter("url = 'u1'")).select("url"), [("u1",)])


def test_single_package_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("weekwatch.llm.web_archives.RANGE_BYTES", 2_000)
    write_packages(
        make_df(
            spark, [(n, "u", random_text(n, 100)) for n in range(50)], PAGE_SCHEMA
        ).coalesce(1),
        str(tmp_path),
    )
    records = read_records(package_index(spark, str(tmp_path)))
    assert records.selectExpr("spark_partition_id()").distinct().count() > 3


def test_truncated_package_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.wacz").write_bytes(
        make_zip({"archive/a.warc": make_warc_record(1)}, zipfile.ZIP_STORED)[:-9]
    )
    with pytest.raises(PythonException, match="cut.wacz: no end of central directory"):
        package_index(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_matches_sql_on_edge_cases(spark, tmp_path, pages):
    write_pages(tmp_path, pages)
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)),
        run_sql(queries.ARCHIVED_PAGES_SQL, tmp_path),
    )


def test_archived_pages_matches_sql_on_small_dataset(spark, small_dir):
    assert_same_rows(
        queries.archived_pages(spark, small_dir),
        run_sql(queries.ARCHIVED_PAGES_SQL, small_dir),
    )
