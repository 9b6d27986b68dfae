"""Read a folder of CSV files and ZIP bundles by byte range, regardless of file names, sizes or count.

Tasks first scan the byte ranges of every file in parallel to find record boundaries (see ``record_ends``).
An uncompressed ZIP member is scanned in place like a standalone file, and its checksum is combined from the per-range
checksums. A compressed member is not splittable, so a single task decompresses it once into the shared folder.
The result is a table of *parts*: byte ranges of uncompressed files that any task can read independently.

Files are opened through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekwatch.session import shuffle_partitions
from weekwatch.sources import bundles
from weekwatch.sources.bundles import CHUNK_BYTES, Member, FileNamePredicate, is_log
from weekwatch.sources.checksums import joined_crc32
from weekwatch.sources.listing import list_files, reachable
from weekwatch.sources.record_ends import SUMMARY_SCHEMA
from weekwatch.sources.tasks import ScratchFile, flat_map, map_partitions, open_file
from weekwatch.storage.workspace import new_scratch_path, materialize

# Ranges per task for a bundle, to amortize the cost of each task reading the entire central directory.
BUNDLE_RANGES = 16

ZIP_SIGNATURES = (b"PK\x03\x04", b"PK\x05\x06")
# A ZIP local header ends with the lengths of the file name and extra field, which precede the member's data.
_LOCAL_HEADER_FORMAT = "<26xHH"

_UPLOAD_COLUMNS = ["name", "size_bytes", "kind"]
_SCAN_SCHEMA = (
    "name string, size_bytes bigint, kind string, member int, file_name string, path string, offset bigint, "
    f"start bigint, length bigint, digest binary, crc bigint, due_crc bigint, defect string, {SUMMARY_SCHEMA}"
)
_PARTS_SCHEMA = (
    "name string, kind string, upload_id bigint, member int, piece int, file_name string, size_bytes bigint, "
    "defect string, path string, offset bigint, start bigint, end bigint, header_bytes bigint"
)


def _logical_file_name(name: str) -> str:
    """Return the file name, or the folder name for part files in a folder such as 'auth.csv'."""
    folder, _, base_name = name.rpartition("/")
    return (
        folder
        if base_name.startswith("part-") and is_log(folder) and not is_log(base_name)
        else name
    )


@dataclass(frozen=True)
class _RangeScanner:
    """Scans one task's byte ranges. For files to be parsed, ``path`` and ``offset`` locate the content."""

    piece_bytes: int
    parsed: FileNamePredicate
    scratch: ScratchFile

    def survey(self, file_range: dict) -> Iterator[dict]:
        path, name, start, size = itemgetter("path", "name", "start", "size_bytes")(
            file_range
        )
        upload = {"name": name, "size_bytes": size, "member": 0}
        file_name = _logical_file_name(name)
        csv_metadata = upload | {
            "kind": "csv",
            "file_name": file_name,
            "path": path,
            "offset": 0,
        }
        with open_file(path) as file:
            if file.read(4) in ZIP_SIGNATURES or name.lower().endswith(".zip"):
                if start % (BUNDLE_RANGES * self.piece_bytes) == 0:
                    yield from (
                        upload | {"kind": "zip"} | scan
                        for scan in self._bundle_share(file, path, start, size)
                    )
            elif self.parsed(file_name):
                yield csv_metadata | self._range(file, start, size)
            elif start == 0:
                yield csv_metadata | self._first_lines(file)

    def _range(
        self, file: BinaryIO, start: int, size: int, parsed: bool = True
    ) -> dict:
        """Compute a range's checksums and, if ``parsed``, scan the lines that start in it."""
        file.seek(max(start - 1, 0))
        previous_byte = file.read(1) if start else b"\n"
        content = file.read(min(self.piece_bytes, size - start))
        scan = {"start": start, "length": len(content), "crc": zlib.crc32(content)}
        scan["digest"] = hashlib.sha256(content).digest()
        if not parsed:
            return scan
        line_offset = (previous_byte + content).find(b"\n")
        lines = (
            bundles.read_to_line_end(content[line_offset:], file)
            if line_offset >= 0
            else b""
        )
        return scan | bundles.scan_line_block(
            lines, start + line_offset, whole_file=size <= self.piece_bytes
        )

    def _first_lines(self, file: BinaryIO) -> dict:
        """Scan only the first lines of an unparsed standalone file, for display in the quarantine."""
        file.seek(0)
        lines = next(bundles.iter_line_blocks(file, self.piece_bytes))
        digest = hashlib.sha256(lines).digest()
        return {
            "start": 0,
            "length": len(lines),
            "digest": digest,
            "defect": bundles.detect_defect(lines),
        }

    def _bundle_share(
        self, bundle: BinaryIO, path: str, start: int, size: int
    ) -> list[dict]:
        """Scan the uncompressed member ranges and other whole members that start in this task's split of a bundle."""
        split = range(start, start + BUNDLE_RANGES * self.piece_bytes)
        scans = []
        try:
            for member in bundles.list_members(bundle):
                entry, member_scans = member.entry, ()
                is_uncompressed = (
                    entry.compress_type == zipfile.ZIP_STORED
                    and entry.file_size == entry.compress_size
                )
                if (
                    is_uncompressed
                    and entry.file_size
                    and 0 <= entry.header_offset < size - entry.file_size
                ):
                    member_scans = self._stored_member(bundle, path, member, split)
                elif min(max(entry.header_offset, 0), size - 1) in split:
                    member_scans = self._streamed_member(member)
                scans += (
                    {"member": member.number, "file_name": member.name} | scan
                    for scan in member_scans
                )
        except bundles.CORRUPT_ARCHIVE_ERRORS:
            bundle.seek(start)
            return [
                {
                    "start": start,
                    "defect": "damaged",
                    "digest": hashlib.sha256(bundle.read(len(split))).digest(),
                }
            ]
        return scans

    def _stored_member(
        self, bundle: BinaryIO, path: str, member: Member, split: range
    ) -> Iterator[dict]:
        header_offset = member.entry.header_offset
        size = member.entry.file_size
        first = max(split.start - header_offset, 0)
        starts = range(
            first + -first % self.piece_bytes,
            min(split.stop - header_offset, size),
            self.piece_bytes,
        )
        if not starts:
            return
        # Opening a member validates its local header against the central directory.
        member.open().close()
        bundle.seek(header_offset)
        lengths = struct.unpack(
            _LOCAL_HEADER_FORMAT, bundle.read(struct.calcsize(_LOCAL_HEADER_FORMAT))
        )
        offset = bundle.tell() + sum(lengths)
        should_parse = self.parsed(member.name)
        metadata = {
            "path": path if should_parse else None,
            "offset": offset,
            "due_crc": member.entry.CRC,
        }
        with open_file(path, offset, size) as content:
            yield from (
                metadata | self._range(content, start, size, should_parse)
                for start in starts
            )

    def _streamed_member(self, member: Member) -> list[dict]:
        digest = hashlib.sha256(str(member.entry.CRC).encode())
        if not self.parsed(member.name):
            return [
                {
                    "start": 0,
                    "length": bundles.read_verified_size(member, self.piece_bytes),
                    "digest": digest.digest(),
                }
            ]

        def copy_to_scratch(stream: BinaryIO) -> Iterator[bytes]:
            for lines in bundles.iter_line_blocks(stream, self.piece_bytes):
                self.scratch.append(lines)
                digest.update(lines)
                yield lines

        location = {"path": self.scratch.path, "offset": self.scratch.size}
        with member.open() as stream:
            scans = bundles.scan_line_blocks(copy_to_scratch(stream), self.piece_bytes)
            return [location | scan | {"digest": digest.digest()} for scan in scans]


def _scan_ranges(
    ranges: Iterator[dict], piece_bytes: int, parsed: FileNamePredicate, folder: str
) -> Iterator[dict]:
    with closing(ScratchFile(folder)) as scratch:
        scanner = _RangeScanner(piece_bytes, parsed, scratch)
        for file_range in ranges:
            yield from scanner.survey(file_range)


def _has_crc_mismatch(surveys: list[dict]) -> bool:
    if any(scan["defect"] == "damaged" for scan in surveys):
        return True
    expected_crc = surveys[0]["due_crc"]
    return expected_crc is not None and expected_crc != joined_crc32(
        map(itemgetter("crc", "length"), surveys)
    )


def _plan_file_parts(surveys: list[dict], upload: dict, piece_bytes: int) -> list[dict]:
    first_scan = surveys[0]
    if first_scan["first_ends"]:
        return [
            first_scan | chunk for chunk in bundles.plan_chunks(surveys, piece_bytes)
        ]
    size = (
        upload["size_bytes"]
        if upload["kind"] == "csv"
        else sum(scan["length"] for scan in surveys)
    )
    return [first_scan | {"piece": 0, "end": first_scan["length"], "size_bytes": size}]


def _plan_upload_parts(upload: dict, piece_bytes: int) -> Iterator[dict]:
    scans = sorted(upload["surveys"], key=itemgetter("member", "start", "digest"))
    scans_by_file = [
        list(file_scans) for _, file_scans in groupby(scans, itemgetter("member"))
    ]
    digest = hashlib.sha256(f"{upload['name']} {upload['size_bytes']}".encode())
    for scan in scans:
        digest.update(f"{scan['file_name']}".encode() + scan["digest"])
    if any(map(_has_crc_mismatch, scans_by_file)):
        parts = [
            {"member": 0, "piece": 0, "file_name": upload["name"], "defect": "damaged"}
        ]
    else:
        parts = (
            part
            for file_scans in scans_by_file
            for part in _plan_file_parts(file_scans, upload, piece_bytes)
        )
    upload_id = int.from_bytes(digest.digest()[:8], signed=True)
    return (
        {"name": upload["name"], "kind": upload["kind"], "upload_id": upload_id} | part
        for part in parts
    )


def scan_files(
    spark: SparkSession,
    listing: DataFrame,
    piece_bytes: int = CHUNK_BYTES,
    parsed: FileNamePredicate = is_log,
) -> DataFrame:
    """Scan the files from ``list_files`` and materialize their parts. ``upload_id`` is a hash of name and content.

    Only files and members whose name matches the ``parsed`` predicate are fully covered by their parts.
    """
    starts = F.expr(
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {piece_bytes}))"
    )
    ranges = listing.withColumn("start", starts).repartition(
        shuffle_partitions(spark), "path", "start"
    )
    scratch_dir = reachable(spark, new_scratch_path(spark, "inflated"))
    scan_partition = partial(
        _scan_ranges, piece_bytes=piece_bytes, parsed=parsed, folder=scratch_dir
    )
    scans = map_partitions(ranges, scan_partition, _SCAN_SCHEMA)
    uploads = scans.groupBy(_UPLOAD_COLUMNS).agg(
        F.collect_list(F.struct(scans.drop(*_UPLOAD_COLUMNS).columns)).alias("surveys")
    )
    return materialize(
        flat_map(
            uploads, partial(_plan_upload_parts, piece_bytes=piece_bytes), _PARTS_SCHEMA
        ),
        "file-parts",
    )


def scan_folder(
    spark: SparkSession, folder: str, parsed: FileNamePredicate = is_log
) -> DataFrame:
    """Run ``scan_files`` on all files in a folder."""
    return scan_files(spark, list_files(spark, folder), parsed=parsed)


def _read_part(part: dict, log_names: Collection[str] | None) -> Iterator[dict]:
    if part["path"] is None:
        if log_names is None:
            yield part
    elif bundles.matches_logs(part["file_name"], log_names):
        with open_file(part["path"], part["offset"], part["end"]) as file:
            header = file.read(part["header_bytes"]) if part["piece"] else None
            file.seek(part["start"])
            yield part | {
                "header": header,
                "content": file.read(part["end"] - part["start"]),
            }


def read_parts(
    parts: DataFrame,
    log_names: Collection[str] | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read parts from ``scan_files`` into the ``bundles.unpack`` schema. Small adjacent members share a task."""
    offset_bucket = F.expr(f"(offset + start) div {piece_bytes}")
    repartitioned = parts.repartition(
        shuffle_partitions(parts.sparkSession), "upload_id", offset_bucket
    )
    return flat_map(
        repartitioned, partial(_read_part, log_names=log_names), bundles.FILES_SCHEMA
    )
