"""Match many glob patterns at once with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern uses one bit for its start state and one per symbol, all packed into a single vector of 64-bit words.
Each input byte advances every pattern: ``state = (state << 1) & enters[byte] | state & stays[byte]``.

``?`` matches one character and ``*`` matches zero or more, excluding slashes in both cases. ``**`` matches anything,
and a backslash escapes the next character. A pattern must match the entire text.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from weekwatch.llm import arrays

_CACHED_WORDS = 1 << 16
_BYTES = np.arange(256)
_IS_CONTINUATION_BYTE = (_BYTES & 0xC0) == 0x80
_NO_SLASH = _BYTES != ord("/")
_LITERAL = np.eye(256, dtype=bool)
_EMPTY_MASK = np.zeros(256, bool)


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


def _compile_states(pattern: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return two byte masks per state: the transition from the previous state and the self-loop."""
    states = [(_EMPTY_MASK, _EMPTY_MASK)]
    for symbol in re.findall(r"\\.|\*+|.", pattern, re.DOTALL):
        if symbol.startswith("*"):
            states[-1] = (states[-1][0], _NO_SLASH if symbol == "*" else ~_EMPTY_MASK)
        elif symbol == "?":
            states.append((_NO_SLASH & ~_IS_CONTINUATION_BYTE, _IS_CONTINUATION_BYTE))
        else:
            states.extend((_LITERAL[byte], _EMPTY_MASK) for byte in symbol[-1].encode())
    return states


def _words(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


@dataclass(frozen=True)
class GlobAutomaton:
    """Compiled glob patterns. Masks use 64 bytes per state, and each input byte costs one operation per 64 states."""

    enters: np.ndarray
    stays: np.ndarray
    initial: np.ndarray
    accepting: np.ndarray
    last_states: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> Self:
        compiled = [_compile_states(pattern) for pattern in patterns]
        offsets = arrays.lengths_to_offsets([len(states) for states in compiled])
        padding = [(_EMPTY_MASK, _EMPTY_MASK)] * (64 - offsets[-1] % 64)
        masks = np.array([state for states in (*compiled, padding) for state in states])
        enters, stays = _words(masks.transpose(1, 2, 0))
        initial, accepting = (
            _words(np.isin(np.arange(len(masks)), ids))
            for ids in (offsets[:-1], offsets[1:] - 1)
        )
        return cls(enters, stays, initial, accepting, offsets[1:] - 1)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        data, offsets = arrays.flatten_to_bytes(texts)
        length_order = np.argsort(np.diff(offsets))
        matches = np.full(len(texts), -1, np.int32)
        batch_size = max(1, _CACHED_WORDS // len(self.initial))
        for rows in np.split(length_order, range(batch_size, len(texts), batch_size)):
            accepted = (
                self._final_states(data, offsets[rows], offsets[rows + 1])
                & self.accepting
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_index]
            lowest_state = 64 * word_index + np.bitwise_count(
                (bits - np.uint64(1)) & ~bits
            )
            matches[rows] = np.where(
                bits != 0, np.searchsorted(self.last_states, lowest_state), -1
            )
        return matches

    def _final_states(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run the automaton on all texts in lockstep. Each stops at its end, or once no byte can change its state."""
        can_change = ~(np.bitwise_and.reduce(self.stays) & self.accepting)
        final = np.tile(self.initial, (len(positions), 1))
        rows = np.arange(len(positions))
        states = final.copy()
        while len(rows):
            active = (positions < ends) & (states & can_change).any(axis=1)
            if not active.all():
                final[rows[~active]] = states[~active]
                rows = rows[active]
                states = states[active]
                positions = positions[active]
                ends = ends[active]
            shifted = states << np.uint64(1)
            shifted[:, 1:] |= states[:, :-1] >> np.uint64(63)
            input_bytes = data[positions]
            states = (shifted & self.enters[input_bytes]) | (
                states & self.stays[input_bytes]
            )
            positions = positions + 1
        return final
