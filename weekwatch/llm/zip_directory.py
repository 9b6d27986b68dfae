"""Locate and read the members of a ZIP or ZIP64 file through its central directory, using only range reads."""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from struct import calcsize, unpack_from

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Struct formats for the ZIP records. Unused fields are skipped as padding.
_EOCD_FORMAT = "<4s8xIIH"
_ZIP64_LOCATOR_FORMAT = "<4s4xQ4x"
_ZIP64_EOCD_FORMAT = "<4s36xQQ"
_DIRECTORY_ENTRY_FORMAT = "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800

_READ_BYTES = 1 << 20


class CorruptPackageError(ValueError):
    """Raised when a package is truncated or malformed."""


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    header_offset: int
    stored_bytes: int


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if min(offset, length) < 0 or offset + length > file.size():
        raise CorruptPackageError(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def _fields(
    struct_format: str, signature: bytes, data: bytes, offset: int = 0
) -> tuple:
    if not data.startswith(signature, offset) or offset + calcsize(struct_format) > len(
        data
    ):
        raise CorruptPackageError(f"expected a record that starts with {signature!r}")
    return unpack_from(struct_format, data, offset)[1:]


def _directory_range(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's length and offset, using the EOCD record whose comment ends at EOF."""
    tail_bytes = min(
        file.size(), calcsize(_ZIP64_LOCATOR_FORMAT) + calcsize(_EOCD_FORMAT) + 0xFFFF
    )
    tail = read_range(file, file.size() - tail_bytes, tail_bytes)
    eocd_offset = len(tail) - calcsize(_EOCD_FORMAT) + 1
    while (
        eocd_offset > 0
        and (eocd_offset := tail.rfind(b"PK\5\6", 0, eocd_offset + 3)) >= 0
    ):
        length, offset, comment_bytes = _fields(
            _EOCD_FORMAT, b"PK\5\6", tail, eocd_offset
        )
        if eocd_offset + calcsize(_EOCD_FORMAT) + comment_bytes != len(tail):
            continue
        locator_offset = eocd_offset - calcsize(_ZIP64_LOCATOR_FORMAT)
        if locator_offset < 0 or not tail.startswith(b"PK\6\7", locator_offset):
            return length, offset
        (zip64_eocd_offset,) = _fields(
            _ZIP64_LOCATOR_FORMAT, b"PK\6\7", tail, locator_offset
        )
        return _fields(
            _ZIP64_EOCD_FORMAT,
            b"PK\6\6",
            read_range(file, zip64_eocd_offset, calcsize(_ZIP64_EOCD_FORMAT)),
        )
    raise CorruptPackageError("no end of central directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace the ``values`` that overflowed 32 bits, in order, with those from the ZIP64 field in ``extra``."""
    while _SEE_ZIP64 in values:
        field_id, length = unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values


def read_directory(file: pa.NativeFile) -> list[Member]:
    length, offset = _directory_range(file)
    directory = read_range(file, offset, length)
    members = []
    position = 0
    while position < length:
        flags, method, stored_bytes, size, *lengths, header_offset = _fields(
            _DIRECTORY_ENTRY_FORMAT, b"PK\1\2", directory, position
        )
        name, extra, _ = unpack_from(
            "{}s{}s{}s".format(*lengths),
            directory,
            position + calcsize(_DIRECTORY_ENTRY_FORMAT),
        )
        if flags & _ENCRYPTED:
            raise CorruptPackageError(f"{name!r} is encrypted")
        _, stored_bytes, header_offset = _resolve_zip64_values(
            [size, stored_bytes, header_offset], extra
        )
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        members.append(
            Member(name.decode(encoding), method, header_offset, stored_bytes)
        )
        position += calcsize(_DIRECTORY_ENTRY_FORMAT) + sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    header = read_range(file, member.header_offset, calcsize(_LOCAL_HEADER_FORMAT))
    return (
        member.header_offset
        + len(header)
        + sum(_fields(_LOCAL_HEADER_FORMAT, b"PK\3\4", header))
    )


def decompress_streams(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptPackageError("a compressed stream is cut short")


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptPackageError(
            f"{member.name} is compressed by the unknown method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_bytes
    chunks = (
        read_range(file, offset, min(_READ_BYTES, end - offset))
        for offset in range(start, end, _READ_BYTES)
    )
    return (
        chunks
        if member.method == STORED
        else decompress_streams(chunks, -zlib.MAX_WBITS)
    )
