"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystroem approximation.

Word similarity is based on shared subsequences, each down-weighted for every symbol it skips. Words are padded
with a boundary symbol on both ends and normalized so that self-similarity is 1. The kernel between two sentences
is the sum over all word pairs, so a single word's contribution is not diluted by the rest.

Values are quantized to binary fractions, which makes all sums exact and results independent of row batching.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from weekwatch.llm import arrays

SYMBOLS = 248

_BLOCK_SUBSEQUENCES = 1 << 16
_FILTER_BITS = 20
_BLOCK_SENTENCES = 256
_MIN_EIGENVALUE = 1e-3
_MAX_NEWTON_STEPS = 50

WeightFunction = Callable[[pa.Array], np.ndarray]


class Vectors(NamedTuple):
    """Sparse feature vectors in COO format: word ``words[i]`` has ``values[i]`` for feature ``subsequences[i]``."""

    words: np.ndarray
    subsequences: np.ndarray
    values: np.ndarray


def quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * 2.0**16) / 2.0**16


class _SubsequenceIndex:
    """Index of sorted, distinct subsequences. A hash filter rejects most misses before the binary search."""

    def __init__(self, subsequences: np.ndarray):
        self._sorted = subsequences
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[self._cells(subsequences)] = True

    @staticmethod
    def _cells(subsequences: np.ndarray) -> np.ndarray:
        return (
            (subsequences * np.uint64(0x9E3779B97F4A7C15)) >> (64 - _FILTER_BITS)
        ).view(np.int64)

    def places(self, subsequences: np.ndarray) -> np.ndarray:
        """Return each subsequence's position in the index, or the index size if it is not found."""
        positions = np.full(len(subsequences), len(self._sorted))
        candidates = np.flatnonzero(self._possible.take(self._cells(subsequences)))
        candidates = candidates[np.argsort(subsequences[candidates])]
        insertion_points = np.searchsorted(self._sorted, subsequences[candidates])
        is_match = (
            self._sorted.take(insertion_points, mode="clip") == subsequences[candidates]
        )
        positions[candidates[is_match]] = insertion_points[is_match]
        return positions


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of ``length`` symbols (at most 7).

    A subsequence may skip up to ``most_skipped`` symbols, and each skip multiplies its weight by ``decay``.
    Words are binary values with one symbol from 1 to ``SYMBOLS - 1`` per byte. A word too short to contain a
    subsequence matches only itself.
    """

    length: int = 4
    most_skipped: int = 3
    decay: float = 0.8

    def _picks(self, size: int) -> np.ndarray:
        """Return the symbol positions of every subsequence of ``size`` symbols, one row per subsequence."""
        length = min(self.length, size)
        patterns = np.array(
            [
                (0, *rest)
                for rest in combinations(
                    range(1, length + self.most_skipped), length - 1
                )
            ]
        )
        positions = (np.arange(size)[:, None, None] + patterns).reshape(-1, length)
        return positions[positions[:, -1] < size]

    def _blocks(self, words: pa.Array) -> Iterator[Vectors]:
        symbols, offsets = arrays.flatten_to_bytes(words)
        sizes = np.diff(offsets) + 2
        weights = self.decay ** np.arange(self.most_skipped + 1)
        for size in np.unique(sizes).tolist():
            positions = self._picks(size)
            skip_counts = positions[:, -1] - positions[:, 0] + 1 - positions.shape[1]
            positions = np.column_stack([size + skip_counts, positions])
            # Pack each subsequence into a uint64: the skip count, the symbols, then boundary symbols as padding.
            positions = np.pad(positions, ((0, 0), (0, 8 - positions.shape[1])))
            word_ids = np.flatnonzero(sizes == size)
            for block in np.array_split(
                word_ids, -(-len(word_ids) * len(positions) // _BLOCK_SUBSEQUENCES)
            ):
                padded_words = np.zeros((len(block), size + len(weights)), np.uint8)
                padded_words[:, 1 : size - 1] = symbols[
                    offsets[block, None] + np.arange(size - 2)
                ]
                padded_words[:, size:] = np.arange(len(weights))
                packed = np.sort(
                    padded_words.take(positions.ravel(), 1).view("<u8")
                ).ravel()
                is_run_start = arrays.run_start_mask(packed >> 8)
                is_run_start[:: len(positions)] = True
                run_ids = np.cumsum(is_run_start) - 1
                values = np.bincount(run_ids, weights.take(packed.astype(np.uint8)))
                starts = run_ids[:: len(positions)]
                counts = np.diff(starts, append=len(values))
                values /= np.repeat(
                    np.sqrt(np.add.reduceat(values * values, starts)), counts
                )
                yield Vectors(
                    np.repeat(block, counts),
                    packed[is_run_start] >> 8,
                    quantize(values),
                )

    def vectors(self, words: pa.Array) -> Vectors:
        """Return the feature vectors of ``words``, sorted by subsequence. Requires at least one word."""
        features = Vectors(*map(np.concatenate, zip(*self._blocks(words), strict=True)))
        order = np.argsort(features.subsequences, kind="stable")
        return Vectors(*(field[order] for field in features))

    def weighted_likeness(
        self, landmarks: pa.Array, coefficients: np.ndarray
    ) -> WeightFunction:
        """Return a function that sums each word's similarities to the landmarks, weighted by ``coefficients``.

        Landmarks are pre-aggregated in feature space, so the time per word is independent of the landmark count.
        """
        if not len(landmarks):
            return lambda words: np.zeros(len(words))
        landmark_vectors = self.vectors(landmarks)
        distinct, inverse = np.unique(
            landmark_vectors.subsequences, return_inverse=True
        )
        weights = quantize(
            np.bincount(
                inverse,
                landmark_vectors.values * coefficients[landmark_vectors.words],
                len(distinct) + 1,
            )
        )
        index = _SubsequenceIndex(distinct)

        def compute_weights(words: pa.Array) -> np.ndarray:
            sums = np.zeros(len(words))
            for block in self._blocks(words):
                np.add.at(
                    sums,
                    block.words,
                    block.values * weights.take(index.places(block.subsequences)),
                )
            return sums

        return compute_weights

    def likeness(
        self, sentences: pa.ListArray, landmarks: pa.Array
    ) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between sentences (lists of words) and landmark words, in blocks of rows."""
        landmark_vectors = self.vectors(landmarks)
        distinct, counts = np.unique(landmark_vectors.subsequences, return_counts=True)
        index = _SubsequenceIndex(distinct)
        offsets = arrays.lengths_to_offsets(counts)
        counts = np.append(counts, 0)
        for start in range(0, len(sentences), _BLOCK_SENTENCES):
            block = sentences.slice(start, _BLOCK_SENTENCES)
            word_vectors = self.vectors(block.flatten())
            positions = index.places(word_vectors.subsequences)
            matches = arrays.concat_ranges(offsets[positions], counts[positions])
            match_counts = counts[positions]
            row_offsets = np.repeat(
                np.arange(len(block)) * len(landmarks), block.value_lengths().to_numpy()
            )
            flat_indices = (
                np.repeat(row_offsets[word_vectors.words], match_counts)
                + landmark_vectors.words[matches]
            )
            products = (
                np.repeat(word_vectors.values, match_counts)
                * landmark_vectors.values[matches]
            )
            yield np.bincount(
                flat_indices, products, len(block) * len(landmarks)
            ).reshape(len(block), -1)


def one_word_sentences(words: pa.Array) -> pa.ListArray:
    return arrays.list_array(words, np.arange(len(words) + 1))


def minimize_hinge_loss(signed_features: np.ndarray, cost: float) -> np.ndarray:
    """Return the ``w`` that minimizes ``|w|^2 / 2 + cost * sum(hinge(signed_features @ w))``.

    Uses Newton's method (Chapelle, 2007). The hinge loss is smoothed between 0 and 1 and linear below 0, which
    bounds the influence of a mislabelled example.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        violations = np.maximum(
            1 - signed_features @ weights.astype(signed_features.dtype), 0
        )
        slopes = np.minimum(violations, 1)
        return (
            weights @ weights / 2
            + cost * np.sum(slopes * (violations - slopes / 2), dtype=float),
            slopes,
        )

    weights = np.zeros(signed_features.shape[1])
    loss, slopes = objective(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        hessian = np.eye(len(weights))
        for rows in np.array_split(np.flatnonzero((slopes > 0) & (slopes < 1)), 8):
            block = signed_features[rows]
            hessian += cost * (block.T @ block)
        step = np.linalg.solve(hessian, cost * (slopes @ signed_features) - weights)
        candidates = (weights + step / 2**halvings for halvings in range(30))
        new_weights = next(
            (
                candidate
                for candidate in candidates
                if objective(candidate)[0] < loss * (1 - 1e-5)
            ),
            None,
        )
        if new_weights is None:
            break
        weights, (loss, slopes) = new_weights, objective(new_weights)
    return weights


def fit_svm(
    kernel: SubsequenceKernel,
    sentences: pa.ListArray,
    labels: np.ndarray,
    landmarks: pa.Array,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit an SVM to sentences labelled +1 or -1 and return the per-landmark coefficients and the bias.

    Whitening the landmark similarities with the landmarks' kernel matrix gives features whose inner product is the
    kernel (Williams and Seeger, 2001), so a linear SVM can be fitted to them.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.vstack(list(kernel.likeness(one_word_sentences(landmarks), landmarks)))
    )
    component_mask = eigenvalues > _MIN_EIGENVALUE
    whitening = eigenvectors[:, component_mask] / np.sqrt(eigenvalues[component_mask])
    features = np.ones((len(sentences), whitening.shape[1] + 1), np.float32)
    offset = 0
    for block in kernel.likeness(sentences, landmarks):
        features[offset : offset + len(block), :-1] = block @ whitening
        offset += len(block)
    features *= labels[:, None]
    weights = minimize_hinge_loss(features, cost)
    return whitening @ weights[:-1], float(weights[-1])
