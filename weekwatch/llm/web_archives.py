"""Read and write web archives packaged as WACZ-layout ZIP files. Reads use byte ranges, without extraction.

A package stores WARC files without ZIP compression under ``archive/`` and CDXJ indexes under ``indexes/``.
Reading takes two steps: ``package_index`` lists the records, and ``read_records`` fetches the selected ones.
This lets many tasks read one large package in parallel, and filtering the index avoids unnecessary reads.

Tasks open the packages through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import json
import string
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.llm import warc, zip_directory
from weekwatch.llm.batches import map_partition_rows
from weekwatch.llm.frames import (
    nest_columns,
    shuffle_partitions,
    stored,
    unnest_columns,
)
from weekwatch.llm.zip_directory import CorruptPackageError
from weekwatch.operators.joins import skew_safe_join
from weekwatch.storage.files import (
    resolve_arrow_path,
    join_path,
    escape_glob,
    list_entry_names,
    qualify_path,
    touch,
)

MEMBER_RECORDS = 50_000
RANGE_BYTES = 2 << 20

_MAX_GAP_BYTES = 64 << 10
_EPOCH = datetime.fromtimestamp(0, UTC)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "package string, member string, offset bigint, length bigint, url string, timestamp string, mime string"
_RECORD_SCHEMA = "package string, offset bigint, headers map<string, string>, http_status int, payload binary"


@contextmanager
def _opened(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_arrow_path(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, struct.error, zlib.error) as exc:
            raise CorruptPackageError(f"{package}: {exc}") from exc


def _list_records(file: pa.NativeFile) -> Iterator[dict]:
    members = zip_directory.read_directory(file)
    archives = {
        basename(member.name): member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    if any(member.method != zip_directory.STORED for member in archives.values()):
        raise CorruptPackageError(
            "WARC members must be stored, or their records cannot be reached by offset"
        )
    data_offsets = {
        name: zip_directory.data_offset(file, member)
        for name, member in archives.items()
    }
    unindexed = dict(archives)
    for index in (
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ):
        content = zip_directory.read_member(file, index)
        chunks = (
            zip_directory.decompress_streams(content, warc.GZIP)
            if index.name.endswith(".gz")
            else content
        )
        for entry in warc.parse_index_entries(chunks):
            name, offset, length = (
                basename(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if not 0 <= offset <= offset + length <= archives[name].stored_bytes:
                raise CorruptPackageError(f"{index.name} points outside {name}")
            unindexed.pop(name, None)
            yield entry | {
                "member": name,
                "offset": data_offsets[name] + offset,
                "length": length,
            }
    read = partial(zip_directory.read_range, file)
    for name, member in unindexed.items():
        for offset, length in warc.find_records(
            read, data_offsets[name], data_offsets[name] + member.stored_bytes
        ):
            yield {"member": name, "offset": offset, "length": length}


def _index_packages(files: Iterable[dict]) -> Iterator[list[dict]]:
    for package in (file["path"] for file in files):
        with _opened(package) as file:
            entries = (entry | {"package": package} for entry in _list_records(file))
            while batch := list(islice(entries, 10_000)):
                yield batch


def package_index(
    spark: SparkSession, folder: str, glob_pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return one row per record in the packages under ``folder``, with its ``offset`` and ``length`` in the package.

    Only ZIP directories and indexes are read. Unindexed WARC members are scanned instead, and their rows have
    null ``url``, ``timestamp`` and ``mime``. A corrupt package fails the job with an error that includes its path.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return map_partition_rows(
        reader.load(escape_glob(folder)).select("path"), _index_packages, _INDEX_SCHEMA
    )


def _coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries so that each group needs one range read. ``entries`` must be sorted by offset."""
    group, end = [], 0
    for entry in entries:
        if group and entry["offset"] > min(
            end + _MAX_GAP_BYTES, group[0]["offset"] + RANGE_BYTES
        ):
            yield group
            group = []
        group.append(entry)
        end = entry["offset"] + entry["length"]
    yield group


def _fetch_records(entries: Iterable[dict]) -> Iterator[list[dict]]:
    for package, package_entries in groupby(entries, lambda entry: entry["package"]):
        with _opened(package) as file:
            for group in _coalesce_reads(package_entries):
                start, end = group[0]["offset"], max(
                    entry["offset"] + entry["length"] for entry in group
                )
                data = zip_directory.read_range(file, start, end - start)
                records = []
                for entry in group:
                    position = entry["offset"] - start
                    headers, status, payload = warc.parse_record(
                        data[position : position + entry["length"]]
                    )
                    records.append(
                        entry
                        | {
                            "headers": headers,
                            "http_status": status,
                            "payload": payload,
                        }
                    )
                yield records


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records referenced by ``package_index`` rows, partitioning the reads by package and byte range.

    ``headers`` has lowercase keys. Revisit records have an empty ``payload``; see ``resolve_revisits``.
    """
    range_id = F.expr(f"offset div {RANGE_BYTES}")
    entries = index_df.select("package", "offset", "length").repartition(
        shuffle_partitions(index_df), "package", range_id
    )
    return map_partition_rows(
        entries.sortWithinPartitions("package", "offset"),
        _fetch_records,
        _RECORD_SCHEMA,
    ).selectExpr(
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS refers_to",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['warc-page-id'] AS bigint) AS page_id",
        "*",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct holding the row referenced by ``refers_to``, or null if it is not in ``records``.

    The input is materialized first, so select only ``record_id``, ``refers_to`` and the other columns you need.
    """
    records = stored(records, "records")
    originals = nest_columns(records, target=F.col("record_id")).join(
        records.selectExpr("refers_to AS target").distinct(), "target", "semi"
    )
    originals = stored(
        originals.groupBy("target").agg(F.first("row").alias("original")), "originals"
    )
    return unnest_columns(
        skew_safe_join(
            nest_columns(records, target=F.col("refers_to")),
            originals,
            ["target"],
            "left",
        ),
        "original",
    )


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    record_key = " ".join([str(page["page_id"]), _target_uri(page["url"]), digest])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _page_record(page: dict, captured_at: datetime, level: int) -> bytes:
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": page["digest"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, page["digest"])
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc.pack_record(
        headers, http_headers.encode() + (b"" if original else payload), level
    )


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": basename(path),
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _add_archive(
    package: zipfile.ZipFile,
    name: str,
    pages: Iterable[dict],
    captured_at: datetime,
    level: int,
) -> list:
    index_lines = []
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = _page_record(page, captured_at, level)
            mime = "warc/revisit" if page["original"] else "text/html"
            entry = {
                "url": _target_uri(page["url"]),
                "mime": mime,
                "status": 200,
                "digest": page["digest"],
            }
            location = {
                "filename": f"{name}.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                warc.format_index_line(timestamp, entry | location).encode()
            )
            offset += len(record)
            yield record

    archive_resource = _add_member(
        package, f"archive/{name}.warc.gz", generate_records()
    )
    return [
        archive_resource,
        _add_member(package, f"indexes/{name}.cdxj", sorted(index_lines)),
    ]


def _write_package(
    pages: Iterator[dict], folder: str, captured_at: datetime, level: int
) -> Iterator[list[dict]]:
    """Write a partition as one package. Renaming a temp file on completion makes failed or duplicate attempts safe."""
    if (first_page := next(pages, None)) is None:
        return
    pages, (file_system, path) = chain([first_page], pages), resolve_arrow_path(folder)
    name = f"part-{TaskContext.get().partitionId():05}.wacz"
    temp_path = join_path(path, f".{uuid.uuid4().hex}.unfinished")
    file_system.create_dir(path)
    with file_system.open_output_stream(
        temp_path, buffer_size=1 << 20
    ) as out, zipfile.ZipFile(out, "w") as package:
        resources = []
        for member_index, page in enumerate(pages):
            member_pages = chain([page], islice(pages, MEMBER_RECORDS - 1))
            resources += _add_archive(
                package, f"data-{member_index}", member_pages, captured_at, level
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    file_system.move(temp_path, join_path(path, name))
    yield [{"package": name}]


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime = _EPOCH,
    level: int = 1,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return the package count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id``
    (nulls last) becomes a response record and the rest become revisit records. Rows tied for the smallest id are
    all responses. Null HTML becomes an empty payload, and payloads are never truncated. Null or empty URLs become
    ``about:blank``; spaces, control characters and non-ASCII characters in URLs are percent-encoded. Other columns
    are ignored. ``level`` is the gzip compression level.
    """
    spark = pages.sparkSession
    if list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    df = df.withColumn("digest", F.expr("'sha256:' || sha2(payload, 256)"))
    duplicate_digests = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr("min(struct(isnull(page_id) AS unnamed, page_id, url)) AS first"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    df = skew_safe_join(
        df, stored(duplicate_digests, "repeated-payloads"), ["digest"], "left"
    ).selectExpr(*df.columns, "IF(page_id <=> first.page_id, NULL, first) AS original")
    folder = qualify_path(spark, folder)
    captured_at = captured_at.astimezone(UTC)
    write_partition = partial(
        _write_package, folder=folder, captured_at=captured_at, level=level
    )
    num_packages = map_partition_rows(df, write_partition, "package string").count()
    touch(spark, join_path(folder, "_SUCCESS"))
    return num_packages
