"""Read and write individual WARC 1.1 records (plain or gzipped per record) and their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping

GZIP = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_SCAN_BYTES = 1 << 16


def pack_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so that it can be decompressed independently."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, GZIP
    )


def _parse_headers(record: bytes) -> tuple[dict[str, str], int]:
    """Return the headers keyed by lowercase name, and the offset of the content block."""
    end = record.index(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", record[:end].decode(errors="replace"))
    if not version.startswith("WARC/"):
        raise ValueError("no WARC record starts here")
    fields = (line.replace("\r\n", "").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, end + len(
        _BLANK_LINE
    )


def parse_record(data: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """Return a record's headers, HTTP status and payload. For HTTP messages, the payload is the undecoded body."""
    record = zlib.decompress(data, GZIP) if data.startswith(_GZIP_MAGIC) else data
    headers, start = _parse_headers(record)
    end = start + int(headers["content-length"])
    if end > len(record):
        raise ValueError("a WARC record is cut short")
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, record[start:end]
    http_headers, _, body = record[start:end].partition(_BLANK_LINE)
    status_match = re.match(rb"HTTP/\S+ (\d{3})", http_headers)
    return headers, int(status_match[1]) if status_match else None, body


def find_records(
    read: Callable[[int, int], bytes], start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Scan an unindexed archive using ``read(offset, length)`` and yield each record's offset and length."""

    def read_chunk(offset: int) -> bytes:
        if offset >= end:
            raise ValueError("a WARC record is cut short")
        return read(offset, min(_SCAN_BYTES, end - offset))

    while start < end:
        data = read_chunk(start)
        if data.startswith(_GZIP_MAGIC):
            decompressor, length = zlib.decompressobj(GZIP), 0
            while not decompressor.eof:
                data = read_chunk(start + length) if length else data
                decompressor.decompress(data)
                length += len(data) - len(decompressor.unused_data)
        else:
            while _BLANK_LINE not in data:
                data += read_chunk(start + len(data))
            headers, block_start = _parse_headers(data)
            length = block_start + int(headers["content-length"]) + len(_BLANK_LINE)
        yield start, length
        start += length


def format_index_line(timestamp: str, entry: Mapping[str, str | int]) -> str:
    """Format a CDXJ line. The sort key is the lowercase URL with the host reversed: ``org,example)/path``."""
    host, path_and_query = re.match(
        r"(?:[^/]*://)?([^/?#]*)([^#]*)", entry["url"].lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'} {timestamp} {json.dumps(entry)}\n"


def parse_index_entries(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Parse a CDXJ index from byte chunks and yield each entry with its ``timestamp``."""

    def parse_lines(lines: list[bytes]) -> Iterator[dict]:
        for line in lines:
            if line.strip() and not line.startswith(b"!meta "):
                _, timestamp, entry = line.split(b" ", 2)
                yield json.loads(entry) | {"timestamp": timestamp.decode()}

    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from parse_lines(lines)
    yield from parse_lines([partial_line])
