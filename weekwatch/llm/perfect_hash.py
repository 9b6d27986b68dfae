"""A minimal perfect hash over byte strings, built as a cascade of bit arrays (Limasset et al., 2017).

At each level every remaining key is hashed to one bit. Keys without a collision set their bit, and colliding keys
move to the next level. A key's slot is the rank of its bit (the number of set bits before it). A string outside the
key set can also hit a set bit, so keys are stored by slot and compared on lookup to reject false positives.
"""

from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weekwatch.llm import arrays

_BITS_PER_KEY = 2
_MAX_LEVELS = 24
_SPARK_SEED = 42
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each binary value, matching Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest, keys.to_numpy(zero_copy_only=False), repeat(_SPARK_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)


def _bit_positions(hashes: np.ndarray, level: int, words: int) -> np.ndarray:
    mixed = arrays.mix64(
        hashes.view(np.uint64) + np.uint64(level * _HASH_MULTIPLIER % 2**64)
    )
    return (mixed % np.uint64(64 * words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A hash table with ``keys`` in slot order. Level ``n`` is ``bits[levels[n]:levels[n + 1]]``, in 64-bit words.

    Keys with identical hashes collide at every level. They occupy the last slots, which are searched directly.
    """

    keys: pa.Array
    bits: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, keys: pa.Array, hashes: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over distinct ``keys``. The result is independent of their order."""
        pending = np.arange(len(keys))
        placed = []
        levels = []
        while len(pending) and len(levels) < _MAX_LEVELS:
            words = -(-_BITS_PER_KEY * len(pending) // 64)
            positions = _bit_positions(hashes[pending], len(levels), words)
            levels.append(np.bincount(positions, minlength=64 * words) == 1)
            collision_free = levels[-1][positions]
            placed.append(
                pending[collision_free][np.argsort(positions[collision_free])]
            )
            pending = pending[~collision_free]
        placed.append(pending[pc.sort_indices(keys.take(pending)).to_numpy()])
        packed = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(
            keys.take(np.concatenate(placed)),
            packed,
            arrays.lengths_to_offsets([len(level) // 64 for level in levels]),
        )

    def slots(self, candidates: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each candidate, or -1 if it is not in the key set."""
        word_ranks = arrays.lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(candidates), -1)
        pending = np.arange(len(candidates))
        for level, (start, end) in enumerate(pairwise(self.levels.tolist())):
            positions = _bit_positions(hashes[pending], level, end - start)
            words = start + (positions >> 6)
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = (self.bits[words] & masks) != 0
            slots[pending[is_set]] = (
                word_ranks[words] + np.bitwise_count(self.bits[words] & (masks - 1))
            )[is_set]
            pending = pending[~is_set]

        hits = np.flatnonzero(slots >= 0)
        is_false_positive = pc.not_equal(
            self.keys.take(slots[hits]), candidates.take(hits)
        )
        slots[hits[np.asarray(is_false_positive)]] = -1
        if len(overflow_keys := self.keys[word_ranks[-1] :]):
            indices = (
                pc.index_in(
                    candidates.take(pending), overflow_keys.cast(candidates.type)
                )
                .fill_null(-1)
                .to_numpy()
            )
            slots[pending[indices >= 0]] = word_ranks[-1] + indices[indices >= 0]
        return slots
