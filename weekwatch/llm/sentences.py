"""Tokenize a batch of texts into sentences and words, encoded in the string kernel's reduced alphabet.

Case and Unicode letter variants are normalized and punctuation inside a word is ignored, so 'Id.i*ot' is encoded
like 'idiot'. Three or more consecutive single letters are merged into one word. Nothing is truncated: very long
words are split into overlapping chunks, and very long sentences into multiple sentences.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekwatch.llm import arrays
from weekwatch.llm.string_kernel import SYMBOLS

MAX_WORD_LENGTH = 18
MAX_SENTENCE_LENGTH = 40

_ASCII = 128
_SIGN, _STOP, _SPACE, _LINE_BREAK = range(SYMBOLS, SYMBOLS + 4)


class Sentences(NamedTuple):
    """Sentence ``s`` belongs to text ``texts[s]``; its distinct words are ``words[members[offsets[s]:offsets[s + 1]]]``."""

    words: pa.Array
    members: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words of each sentence."""
        return np.add.reduceat(word_values[self.members], self.offsets[:-1])


def _encode_character(character: str) -> int:
    """Map a normalized character to a symbol. ASCII alphanumerics keep their code; other scripts share higher symbols."""
    normalized = unicodedata.normalize("NFKC", character)[0].casefold()[0]
    if normalized.isspace():
        return _LINE_BREAK if normalized == "\n" else _SPACE
    if not normalized.isalnum():
        return _STOP if normalized in ".!?" else _SIGN
    return (
        ord(normalized)
        if normalized.isascii()
        else _ASCII + ord(normalized) % (SYMBOLS - _ASCII)
    )


def _encode_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        arrays.flatten_to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    symbol_table = np.zeros(int(code_points.max(initial=_ASCII)) + 1, np.uint8)
    alphabet = [
        *range(_ASCII),
        *pc.unique(code_points[code_points >= _ASCII]).to_pylist(),
    ]
    symbol_table[alphabet] = [
        _encode_character(chr(code_point)) for code_point in alphabet
    ]
    return symbol_table[code_points], arrays.lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def _find_word_spans(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and its length excluding punctuation."""
    starts, ends = arrays.find_true_runs(symbols < _SPACE, offsets)
    punctuation = np.flatnonzero((symbols == _SIGN) | (symbols == _STOP))
    lengths = (
        ends
        - starts
        - np.bincount(
            np.searchsorted(ends, punctuation, "right"), minlength=len(starts)
        )
    )
    starts = starts[lengths > 0]
    lengths = lengths[lengths > 0]

    run_starts, run_ends = arrays.find_true_runs(
        lengths == 1, np.searchsorted(starts, offsets)
    )
    run_starts, run_lengths = (
        run_starts[run_ends - run_starts >= 3],
        (run_ends - run_starts)[run_ends - run_starts >= 3],
    )
    lengths[arrays.concat_ranges(run_starts, run_lengths)] = 0
    lengths[run_starts] = run_lengths
    return starts[lengths > 0], lengths[lengths > 0]


def split_sentences(texts: pa.Array | pa.ChunkedArray) -> Sentences:
    """Split texts at line breaks and at '.', '!' or '?' followed by whitespace, dropping sentences with no words."""
    symbols, offsets = _encode_texts(texts)
    starts, lengths = _find_word_spans(symbols, offsets)
    sentence_ends = (
        np.flatnonzero(
            (symbols[1:] == _LINE_BREAK)
            | ((symbols[1:] == _SPACE) & (symbols[:-1] == _STOP))
        )
        + 1
    )

    stride = MAX_WORD_LENGTH // 2
    chunk_counts = np.maximum((lengths - 1) // stride, 1)
    parent_indices = np.repeat(np.arange(len(starts)), chunk_counts)
    shifts = stride * arrays.concat_ranges(0, chunk_counts)
    chunk_starts = arrays.lengths_to_offsets(lengths)[parent_indices] + shifts
    chunk_lengths = np.minimum(lengths[parent_indices] - shifts, MAX_WORD_LENGTH)
    word_ids, words = arrays.factorize(
        arrays.substrings(symbols[symbols < SYMBOLS], chunk_starts, chunk_lengths)
    )

    starts = starts[parent_indices]
    sentence_starts = np.unique(
        np.searchsorted(starts, np.concatenate([sentence_ends, offsets]))
    )
    is_sentence_start = (
        arrays.concat_ranges(0, np.diff(sentence_starts)) % MAX_SENTENCE_LENGTH == 0
    )
    occurrences = np.sort(((np.cumsum(is_sentence_start) - 1) << 32) | word_ids)
    occurrences = occurrences[arrays.run_start_mask(occurrences)]
    sentence_offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(occurrences >> 32)), len(occurrences)
    )
    return Sentences(
        words,
        occurrences & 0xFFFFFFFF,
        sentence_offsets,
        np.searchsorted(offsets, starts[is_sentence_start], "right") - 1,
    )
