"""Read raw mail messages (RFC 5322, with MIME) from tar and ZIP archives into mail log rows.

A compressed archive is not splittable, so a single task streams it and only extracts the messages. These are
stored as rows and then decoded in parallel, with the number of tasks scaling with their size.
"""

import binascii
import bz2
import email
import gzip
import lzma
import re
import tarfile
from calendar import timegm
from collections.abc import Iterator
from email import errors
from email.message import Message
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.session import shuffle_partitions
from weekwatch.sources import bundles
from weekwatch.sources.tasks import flat_map, open_file

# Maps each mail log column to its source header.
HEADERS = {
    "message_id": "message-id",
    "date_text": "date",
    "sender": "from",
    "recipients": "to",
    "subject": "subject",
}

_ORIGIN_SCHEMA = "archive string, member string, stored_at double, problem string"
_RAW_SCHEMA = f"{_ORIGIN_SCHEMA}, content binary"
_DECODED_SCHEMA = ", ".join(
    [_ORIGIN_SCHEMA, *(f"{column} string" for column in HEADERS), "content string"]
)

# Maps each compression format's magic bytes to its opener.
_DECOMPRESSORS = {b"\x1f\x8b": gzip.open, b"BZh": bz2.open, b"\xfd7zXZ": lzma.open}
_HEADER_FOLD = re.compile(r"\r?\n(?=[ \t])")
_ENCODED_WORD = re.compile(r"=\?([^?\s*]+)(?:\*[\w-]+)?\?([bBqQ])\?([!->@-~]*)\?=")
_ENCODED_WORDS = re.compile(
    rf"{_ENCODED_WORD.pattern}(?:[ \t]*{_ENCODED_WORD.pattern})*"
)
_BASE64_DEFECTS = (
    errors.InvalidBase64CharactersDefect,
    errors.InvalidBase64LengthDefect,
)
_MAX_EPOCH_SECONDS = 253_402_300_799


def _iter_tar_members(archive: BinaryIO) -> Iterator[tuple[str, float, int, BinaryIO]]:
    prefix = archive.peek(8)
    stream = next(
        (
            opener(archive)
            for magic, opener in _DECOMPRESSORS.items()
            if prefix.startswith(magic)
        ),
        archive,
    )
    with tarfile.open(fileobj=stream, mode="r|", errors="replace") as tar:
        while entry := tar.next():
            tar.members.clear()
            if entry.isfile():
                yield entry.name, entry.mtime, entry.size, tar.extractfile(entry)
        # Drain the stream: tarfile treats a corrupt header as EOF, and checksums are only verified after the last byte.
        is_padding = [
            not any(block) for block in iter(partial(tar.fileobj.read, 1 << 20), b"")
        ]
    if not is_padding or not all(is_padding):
        raise tarfile.ReadError(
            "The archive does not end in zeros after its last readable member."
        )


def _iter_zip_members(archive: BinaryIO) -> Iterator[tuple[str, float, int, BinaryIO]]:
    for member in bundles.list_members(archive):
        year, month, *rest = member.entry.date_time
        yield member.name, timegm(
            (year, min(max(month, 1), 12), *rest)
        ), member.entry.file_size, member.open()


def _unpack_archive(listed: dict) -> Iterator[dict]:
    with open_file(listed["path"]) as archive:
        try:
            members = (
                _iter_zip_members(archive)
                if archive.peek(4).startswith(b"PK\x03\x04")
                else _iter_tar_members(archive)
            )
            for name, modified_at, size, stream in members:
                result = (
                    {"problem": "too_large"}
                    if size > bundles.LONGEST_RECORD
                    else {"content": stream.read()}
                )
                yield {
                    "archive": listed["name"],
                    "member": name,
                    "stored_at": float(modified_at),
                } | result
        except (tarfile.TarError, *bundles.CORRUPT_ARCHIVE_ERRORS):
            yield {"archive": listed["name"], "problem": "damaged"}


def read_raw_messages(listing: DataFrame) -> DataFrame:
    """Read the ``content`` and modification time (``stored_at``) of every file ``member`` in each listed ``archive``.

    Supports ZIP and tar (uncompressed, gzip, bzip2 or xz), regardless of file name. An unsupported or partly unreadable
    archive yields a final row whose ``problem`` is 'damaged', which invalidates its earlier rows.
    """
    return flat_map(
        listing.repartition(shuffle_partitions(listing.sparkSession), "path"),
        _unpack_archive,
        _RAW_SCHEMA,
    )


def _decode_text(data: bytes, charset: str | None = None) -> str:
    """Decode with ``charset``. If it is missing or ASCII, which clients often misdeclare, try UTF-8, then Latin-1."""
    if charset not in (None, "us-ascii"):
        # Re-encoding rejects the lone surrogates that some charsets allow.
        return data.decode(charset).encode().decode()
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("latin-1")


def _decode_encoded_words(words: re.Match) -> str:
    """Decode adjacent encoded words together, since a character may span them. Return invalid input unchanged."""
    runs: list[list] = []
    try:
        for charset, encoding, payload in _ENCODED_WORD.findall(words[0]):
            data = (
                binascii.a2b_base64(f"{payload}==")
                if encoding in "bB"
                else binascii.a2b_qp(payload, header=True)
            )
            if not runs or runs[-1][1] != charset.lower():
                runs.append([b"", charset.lower()])
            runs[-1][0] += data
        return "".join(_decode_text(*run) for run in runs)
    except (ValueError, LookupError):
        return words[0]


def _decode_header(raw: str) -> str:
    unfolded = _HEADER_FOLD.sub(
        "", _decode_text(raw.encode("ascii", "surrogateescape"))
    )
    return _ENCODED_WORDS.sub(_decode_encoded_words, unfolded.strip(" \t"))


def _extract_body(message: Message) -> str:
    """Return the first non-attachment text part, preferring text/plain, or an empty string if there is none."""
    text_parts = (
        part for part in message.walk() if part.get_content_maintype() == "text"
    )
    inline_parts = [
        part for part in text_parts if part.get_content_disposition() != "attachment"
    ]
    if not inline_parts:
        return ""
    part = min(
        inline_parts, key=lambda candidate: candidate.get_content_subtype() != "plain"
    )
    data = part.get_payload(decode=True)
    if any(isinstance(defect, _BASE64_DEFECTS) for defect in part.defects):
        raise ValueError("The body is not the base64 that it claims to be.")
    return _decode_text(data, part.get_content_charset())


def decode_message(raw: bytes) -> dict:
    """Return the unfolded, decoded ``HEADERS`` and the body as ``content``, or a ``problem`` on failure.

    Addresses and dates remain unvalidated strings. If a header is repeated, the first occurrence is used.
    """
    try:
        message = email.message_from_bytes(raw)
        raw_headers = {
            name.lower(): value for name, value in reversed(list(message.raw_items()))
        }
        headers = {
            column: _decode_header(raw_headers[name])
            for column, name in HEADERS.items()
            if name in raw_headers
        }
        return (
            headers | {"content": _extract_body(message)}
            if headers
            else {"problem": "no_headers"}
        )
    except (ValueError, LookupError, RecursionError):
        return {"problem": "undecodable"}


def decode_messages(raw_messages: DataFrame) -> DataFrame:
    """Decode the output of ``read_raw_messages`` into mail log columns, setting ``problem`` on failure.

    ``event_id`` is the numeric part of a Message-ID like '<17@host>'. Other Message-IDs are hashed; if there is none,
    the remaining fields are hashed instead. ``received_at`` is the archive member's modification time, in UTC.
    """

    def decode_row(row: dict) -> Iterator[dict]:
        content = row.pop("content")
        yield row if row["problem"] else row | decode_message(content)

    header_columns = [column for column in HEADERS if column != "message_id"]
    id_sql = r"try_cast(regexp_extract(message_id, r'^<(-?\d+)@') AS bigint)"
    seconds_sql = f"bigint(least(greatest(stored_at, 0), {_MAX_EPOCH_SECONDS}))"
    return flat_map(raw_messages, decode_row, _DECODED_SCHEMA).select(
        "archive",
        "member",
        "problem",
        F.coalesce(
            F.expr(id_sql),
            F.expr("nvl2(message_id, xxhash64(message_id), NULL)"),
            F.xxhash64(*header_columns, "content"),
        ).alias("event_id"),
        *header_columns,
        F.col("content").alias("body"),
        F.expr(
            f"TIMESTAMP_NTZ '1970' + INTERVAL 1 SECOND * {seconds_sql} AS received_at"
        ),
    )
