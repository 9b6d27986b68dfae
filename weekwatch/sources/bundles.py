"""Unpack uploads on the executors: extract ZIP bundle members and split large files into chunks.

Chunks end on CSV record boundaries, so different tasks can parse the chunks of one file, and concatenating them
restores the file byte for byte.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from weekwatch.catalog import get_log_for_file
from weekwatch.sources.record_ends import find_record_ends, summarize_boundaries
from weekwatch.sources.tasks import flat_map

CHUNK_BYTES = 4 << 20
# A row cannot hold much more than this, so a file with a line or closed quoted field this long is rejected.
LONGEST_RECORD = 256 << 20
# A bundle stored in a table cell is buffered in memory if its uncompressed size is at most this many chunks.
MAX_BUFFERED_CHUNKS = 16

FILES_SCHEMA = (
    "kind string, upload_id bigint, member int, piece int, file_name string, size_bytes bigint, "
    "defect string, header binary, content binary"
)

# Errors raised when an archive is truncated, corrupt, encrypted or uses an unsupported compression method.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

FileNamePredicate = Callable[[str], bool]


def is_log(file_name: str) -> bool:
    return get_log_for_file(file_name) is not None


def is_csv(file_name: str) -> bool:
    return file_name.lower().endswith(".csv")


def matches_logs(file_name: str, log_names: Collection[str] | None) -> bool:
    """Return whether a file belongs to one of ``log_names``. None matches every file, including non-log files."""
    return log_names is None or get_log_for_file(file_name) in log_names


class Member(NamedTuple):
    """A file in an upload, with its index in that upload and, for a bundle, its ZIP central directory ``entry``."""

    number: int
    name: str
    open: Callable[[], BinaryIO]
    entry: zipfile.ZipInfo | None = None


def list_members(bundle: BinaryIO) -> list[Member]:
    bundle.seek(0)
    starts_with_member = bundle.read(4) == b"PK\x03\x04"
    archive = zipfile.ZipFile(bundle)
    entries = archive.infolist()
    if starts_with_member and all(entry.header_offset for entry in entries):
        raise zipfile.BadZipFile(
            "The bundle is cut short; its only index is that of an inner archive."
        )
    files = enumerate(entry for entry in entries if not entry.is_dir())
    return [
        Member(index, entry.filename, partial(archive.open, entry), entry)
        for index, entry in files
    ]


def read_to_line_end(block: bytes, stream: BinaryIO) -> bytes:
    """Extend ``block``, just read from ``stream``, to the end of its last line."""
    return (
        block + stream.readline(LONGEST_RECORD)
        if block and not block.endswith(b"\n")
        else block
    )


def iter_line_blocks(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes]:
    """Yield line-aligned blocks of about ``piece_bytes`` bytes. An empty stream yields one empty block."""
    yield read_to_line_end(stream.read(piece_bytes), stream)
    while block := stream.read(piece_bytes):
        yield read_to_line_end(block, stream)


def detect_defect(block: bytes) -> str | None:
    """Return the defect in this block that makes its file unparseable, or None if there is none."""
    if len(block) > LONGEST_RECORD:
        return "record_too_long"
    try:
        block.decode()
    except UnicodeDecodeError:
        return "not_utf8"
    return None


def scan_line_block(block: bytes, offset: int, whole_file: bool = False) -> dict:
    """Summarize the block at byte ``offset`` for ``plan_chunks``. A ``whole_file`` block needs no split points."""
    return summarize_boundaries(b"" if whole_file else block, offset) | {
        "defect": detect_defect(block)
    }


def scan_line_blocks(blocks: Iterable[bytes], piece_bytes: int) -> Iterator[dict]:
    """Apply ``scan_line_block`` to each block from ``iter_line_blocks``, adding its ``start`` and ``length``."""
    start = 0
    for block in blocks:
        yield scan_line_block(block, start, start + len(block) < piece_bytes) | {
            "start": start,
            "length": len(block),
        }
        start += len(block)


def plan_chunks(scans: Sequence[dict], piece_bytes: int) -> list[dict]:
    """Return each chunk's ``piece`` index, ``start``, ``end`` and file metadata, given all block scans in order."""
    size = sum(scan["length"] for scan in scans)
    defect = next(filter(None, (scan["defect"] for scan in scans)), None)
    header_bytes, *boundaries = [
        end for end in find_record_ends(scans) if end < size
    ] or [0]
    if any(
        end - start > LONGEST_RECORD for start, end in pairwise([0, *boundaries, size])
    ):
        defect, header_bytes, boundaries = (
            "record_too_long",
            0,
            range(piece_bytes, size, piece_bytes),
        )
    metadata = {"size_bytes": size, "defect": defect, "header_bytes": header_bytes}
    return [
        metadata | {"piece": n, "start": a, "end": b}
        for n, (a, b) in enumerate(pairwise([0, *boundaries, size]))
    ]


def _plan_stream_chunks(stream: BinaryIO, piece_bytes: int) -> list[dict]:
    return plan_chunks(
        list(scan_line_blocks(iter_line_blocks(stream, piece_bytes), piece_bytes)),
        piece_bytes,
    )


def _read_chunks(stream: BinaryIO, chunk_plan: Sequence[dict]) -> Iterator[dict]:
    header = None
    for chunk in chunk_plan:
        content = stream.read(chunk["end"] - chunk["start"])
        yield chunk | {"header": header, "content": content}
        header = content[: chunk["header_bytes"]] if header is None else header


def split_into_chunks(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes]:
    """Split a seekable stream on record boundaries into chunks of about ``piece_bytes`` bytes."""
    chunk_plan = _plan_stream_chunks(stream, piece_bytes)
    stream.seek(0)
    return (chunk["content"] for chunk in _read_chunks(stream, chunk_plan))


def read_verified_size(member: Member, piece_bytes: int) -> int:
    """Return a member's size by reading it to the end, which also verifies its checksum."""
    with member.open() as stream:
        return sum(map(len, iter(partial(stream.read, piece_bytes), b"")))


def _list_upload_members(upload: dict, piece_bytes: int) -> list[Member]:
    if upload["kind"] != "zip":
        return [Member(0, upload["file_name"], partial(io.BytesIO, upload["content"]))]
    members = list_members(io.BytesIO(upload["content"]))
    if (
        sum(member.entry.file_size for member in members)
        > MAX_BUFFERED_CHUNKS * piece_bytes
    ):
        return members
    return [
        member._replace(
            open=partial(io.BytesIO, member.open().read(member.entry.file_size + 1))
        )
        for member in members
    ]


def _plan_member_chunks(
    member: Member, piece_bytes: int, parsed: FileNamePredicate
) -> list[dict]:
    """Plan a member's chunks. If it is not ``parsed``, keep only a standalone file's first block, for the quarantine."""
    if parsed(member.name):
        return _plan_stream_chunks(member.open(), piece_bytes)
    first_block = (
        None if member.entry else next(iter_line_blocks(member.open(), piece_bytes))
    )
    size = read_verified_size(member, piece_bytes)
    return [
        {
            "piece": 0,
            "size_bytes": size,
            "content": first_block,
            "defect": detect_defect(first_block or b""),
        }
    ]


def _unpack_upload(
    upload: dict,
    log_names: Collection[str] | None,
    piece_bytes: int,
    parsed: FileNamePredicate,
) -> Iterator[dict]:
    upload_key = {"kind": upload["kind"], "upload_id": upload["upload_id"]}
    try:
        members = _list_upload_members(upload, piece_bytes)
        chunk_plans = [
            _plan_member_chunks(member, piece_bytes, parsed) for member in members
        ]
    except CORRUPT_ARCHIVE_ERRORS:
        if log_names is None:
            yield upload_key | {
                "member": 0,
                "piece": 0,
                "file_name": upload["file_name"],
                "defect": "damaged",
            }
        return
    for member, chunk_plan in zip(members, chunk_plans, strict=True):
        if matches_logs(member.name, log_names):
            chunks = (
                _read_chunks(member.open(), chunk_plan)
                if parsed(member.name)
                else chunk_plan
            )
            yield from (
                upload_key | {"member": member.number, "file_name": member.name} | chunk
                for chunk in chunks
            )


def unpack(
    uploads_df: DataFrame,
    log_names: Collection[str] | None = None,
    piece_bytes: int = CHUNK_BYTES,
    parsed: FileNamePredicate = is_log,
) -> DataFrame:
    """Return one ``FILES_SCHEMA`` row per chunk of every uploaded file, optionally filtered to ``log_names``.

    Each upload has ``kind`` ('csv' or 'zip'), ``upload_id``, ``file_name`` and ``content``. Files whose name matches
    ``parsed`` are returned in full, and chunks after the first include the ``header`` line. A bundle that cannot be
    read completely produces a single row with the defect 'damaged', so none of its data is used.
    """
    unpack_upload = partial(
        _unpack_upload, log_names=log_names, piece_bytes=piece_bytes, parsed=parsed
    )
    return flat_map(uploads_df, unpack_upload, FILES_SCHEMA)
