"""Word shingling and fast similarity sketches for batches of texts.

Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct
n-grams of ``size`` words; a shorter text yields a single shingle of all its words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weekwatch.llm import arrays

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_MIN_DRAWS = 4096

ShingleSets = tuple[np.ndarray, np.ndarray]


def _factorize_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    data, offsets = arrays.flatten_to_bytes(pc.ascii_lower(texts))
    words, word_counts = arrays.extract_words(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    return *arrays.factorize(words), word_counts


def _build_shingle_sets(
    words: np.ndarray,
    word_counts: np.ndarray,
    size: int,
    combine: Callable[..., np.ndarray],
) -> ShingleSets:
    """Reduce each shingle's words with ``combine`` and deduplicate per text. Values in ``words`` must be nonzero."""
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    shingle_starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts)[:-1], shingle_counts
    )
    offsets = arrays.lengths_to_offsets(shingle_counts)
    shingles = words[shingle_starts]
    for position in range(1, size):
        next_words = words.take(shingle_starts + position, mode="clip")
        next_words[offsets[:-1][(word_counts > 0) & (word_counts <= position)]] = 0
        shingles = combine(shingles, next_words)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = arrays.run_start_mask(shingles)
    is_distinct[offsets[:-1][word_counts > 0]] = True
    return shingles[is_distinct], np.diff(
        arrays.lengths_to_offsets(is_distinct)[offsets]
    )


def hash_shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> ShingleSets:
    """Return the flattened shingle sets as 64-bit hashes, and each set's size. Hashes are stable across batches."""
    word_ids, vocabulary, word_counts = _factorize_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return _build_shingle_sets(
        hashes[word_ids],
        word_counts,
        size,
        lambda shingles, words: arrays.mix64(shingles * _HASH_MULTIPLIER + words),
    )


def factorize_shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> ShingleSets:
    """Return the flattened shingle sets as small, collision-free ids local to this batch, and each set's size."""
    word_ids, vocabulary, word_counts = _factorize_words(texts)

    def combine(shingles: np.ndarray, words: np.ndarray) -> np.ndarray:
        return arrays.factorize(
            shingles.astype(np.int64) * (len(vocabulary) + 1) + words
        )[0].copy()

    return _build_shingle_sets(word_ids + 1, word_counts, size, combine)


def similarity_sketches(
    hashes: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Compute a sketch of ``width`` coordinates for each set (Dahlgaard, Knudsen and Thorup, 2017).

    Each round hashes every element to a bin, and a bin keeps the minimum value from its earliest round. A set is
    done once all its bins are filled, which takes a single round for large sets. Round ``width + i`` puts all
    elements into bin ``i``, so no bin stays empty. Two sets match on a coordinate with probability equal to
    their Jaccard similarity, and the number of matches satisfies Chernoff bounds.
    """
    sketches = np.full((len(sizes), width), _EMPTY, np.uint64)
    active_sets, next_round = np.flatnonzero(sizes), 0
    row_starts = np.repeat(active_sets * width, sizes[active_sets])
    while len(active_sets):
        # Extra rounds do not change a completed sketch, so rounds can be batched when few elements remain.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + _MIN_DRAWS // len(hashes), 2 * width),
            dtype=np.uint64,
        )
        rounds, next_round = rounds[:, None], next_round + len(rounds)
        round_hashes = arrays.mix64(hashes ^ arrays.mix64(rounds + 1))
        bins = np.where(
            rounds < width, ((round_hashes & 0xFFFFFFFF) * width) >> 32, rounds % width
        ).view(np.int64)
        values = (rounds << _VALUE_BITS) | (round_hashes >> (64 - _VALUE_BITS))
        np.minimum.at(sketches.reshape(-1), (row_starts + bins).ravel(), values.ravel())
        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY
        element_mask = np.repeat(has_empty_bins, sizes[active_sets])
        active_sets = active_sets[has_empty_bins]
        hashes = hashes[element_mask]
        row_starts = row_starts[element_mask]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return a signed 64-bit key for each LSH band of each sketch."""
    keys = np.arange(bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // bands, axis=1):
        keys = arrays.mix64(keys * _HASH_MULTIPLIER + coordinates)
    return keys.view(np.int64)
