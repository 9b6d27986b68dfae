"""NumPy helpers for batches of strings or lists stored as a flat array with offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every segment."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    if values.dtype.kind == "S":
        # Arrow compares byte strings several times faster than NumPy.
        strings = pa.Array.from_buffers(
            pa.binary(values.itemsize), len(values), [None, pa.py_buffer(values)]
        )
        is_run_start[1:] = pc.not_equal(strings[1:], strings[:-1])
    else:
        is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive segments into batches. Excluding its last segment, each is shorter than ``target_size``."""
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // target_size)
    )
    return (
        slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(lengths)])
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of True, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning integer codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` (in elements, not bytes) into an Arrow binary array that shares its memory."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy possibly overlapping segments of ``data`` into an Arrow binary array."""
    chunks = [
        data[concat_ranges(starts[batch], lengths[batch])]
        for batch in slices(lengths, 1 << 16)
    ]
    return binary_array(
        np.concatenate([data[:0], *chunks]), lengths_to_offsets(lengths)
    )


def extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words (maximal runs of bytes selected by ``word_mask``) and the word count of each string."""
    starts, ends = find_true_runs(word_mask, offsets)
    return binary_array(data[word_mask], lengths_to_offsets(ends - starts)), np.diff(
        np.searchsorted(starts, offsets)
    )


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte of ``data``, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def all_characters() -> pa.Array:
    """Return every Unicode code point as a string, for building lookup tables. Surrogates are replaced with NUL."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return binary_array(data, character_offsets(data)).cast(pa.string())


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 ``data``, followed by the total length."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def byte_classes(data: np.ndarray, class_by_code_point: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    classes = class_by_code_point[data]
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for byte_index in range(1, width):
            code_points = (code_points << 6) | (data[starts + byte_index] & 0x3F)
        for byte_index in range(width):
            classes[starts + byte_index] = class_by_code_point[code_points]
    return classes
