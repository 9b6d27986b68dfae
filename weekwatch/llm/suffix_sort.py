"""Blockwise suffix sorting with a difference cover (Kaerkkaeinen, 2007).

For any two positions, some offset below ``PERIOD`` shifts both into the *cover sample*. Once the sample is
ranked, two suffixes with the same first ``PERIOD`` bytes can be compared with one lookup each, regardless of the
length of their common prefix. The suffix array is therefore built one bucket at a time and never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from weekwatch.llm.arrays import run_start_mask, sliding_byte_windows

PERIOD = 32
# Every remainder modulo PERIOD is the difference of two of these.
COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 15

_SAMPLES_PER_BUCKET = 32
_REMAINDERS = np.arange(PERIOD)
_IN_COVER = np.isin((_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, COVER)
_COMMON_STEP = (_IN_COVER[:, None] & _IN_COVER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, _REMAINDERS)


def _sort_by_prefix(
    text: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each bucket's indices into ``starts``, sorted by ``PERIOD``-byte prefix, and a mask of prefix changes."""
    leading_bytes = sliding_byte_windows(text, ">u8")[starts].astype(np.uint64)
    prefixes = sliding_byte_windows(text, f"S{PERIOD}")
    sampled_keys = np.sort(
        leading_bytes[:: max(1, BUCKET_SUFFIXES // _SAMPLES_PER_BUCKET)]
    )
    splitters = np.unique(sampled_keys[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET])
    bucket_ids = np.searchsorted(splitters, leading_bytes).astype(
        np.min_scalar_type(len(splitters))
    )
    for indices in np.split(
        np.argsort(bucket_ids, kind="stable"), np.cumsum(np.bincount(bucket_ids))
    ):
        if len(indices):
            # Presort by integer key: it is much faster than sorting strings and leaves them nearly sorted.
            indices = indices[np.argsort(leading_bytes[indices])]
            keys = prefixes[starts[indices]]
            order = np.argsort(keys, kind="stable")
            yield indices[order], run_start_mask(keys[order])


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs of two or more, given a mask of run starts."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _rank_at(ranks: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up ranks by sample index. Indices past the end get negative ranks, so shorter suffixes sort first."""
    return np.where(indices < len(ranks), ranks.take(indices, mode="clip"), -indices)


def sample_ranks(text: np.ndarray) -> np.ndarray:
    """Rank the cover sample's suffixes by prefix doubling and return the ranks in text order."""
    sample = (np.arange(0, len(text), PERIOD)[:, None] + COVER).ravel()
    sample = sample[sample < len(text)]
    ranks = np.empty(len(sample), np.int32)
    num_ranked = 0
    ties = [sample[:0]]
    for indices, is_run_start in _sort_by_prefix(text, sample):
        ranks[indices] = num_ranked + np.maximum.accumulate(
            is_run_start * np.arange(len(is_run_start))
        )
        num_ranked += len(indices)
        ties.append(indices[_tie_mask(is_run_start)])

    tied, offset = np.concatenate(ties), len(COVER)
    while len(tied):
        keys = (ranks[tied].astype(np.int64) << 32) + _rank_at(ranks, tied + offset)
        order = np.argsort(keys, kind="stable")
        tied, is_run_start, positions = (
            tied[order],
            run_start_mask(keys[order]),
            np.arange(len(tied)),
        )
        ranks[tied] += np.maximum.accumulate(
            is_run_start * positions
        ) - np.maximum.accumulate(run_start_mask(ranks[tied]) * positions)
        tied = tied[_tie_mask(is_run_start)]
        offset = 2 * offset
    return ranks


def _compare_tied(ranks: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each pair."""
    offset = _COMMON_STEP[left % PERIOD, right % PERIOD]

    def get_ranks(starts: np.ndarray) -> np.ndarray:
        return _rank_at(
            ranks, starts // PERIOD * len(COVER) + _COVER_INDEX[starts % PERIOD]
        )

    return np.sign(get_ranks(left + offset) - get_ranks(right + offset))


def sort_suffixes(text: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the suffix array in consecutive buckets, as indices into ``starts``.

    Suffixes with the same first eight bytes share a bucket. All tied groups in a bucket are quicksorted together.
    """
    ranks = sample_ranks(text)
    rng = np.random.default_rng(0)
    for indices, is_run_start in _sort_by_prefix(text, starts):
        positions = np.arange(len(indices))
        while (is_tied := _tie_mask(is_run_start)).any():
            positions = positions[is_tied]
            is_run_start = is_run_start[is_tied]
            run_starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            suffixes = starts[indices[positions]]
            pivots = suffixes[
                run_starts
                + rng.integers(1 << 30) % np.diff(run_starts, append=len(is_run_start))
            ]
            keys = 3 * run_ids + _compare_tied(ranks, suffixes, pivots[run_ids])
            order = np.argsort(keys, kind="stable")
            indices[positions], is_run_start = indices[
                positions[order]
            ], run_start_mask(keys[order])
        yield indices
