"""Byte-level BPE encoding and decoding by batched merge rounds.

A batch of texts is cut into words, and the symbols of its distinct words lie in one flat array. Each round
merges the lowest-ranked pair of every word at once; ranks come from a binary search over the sorted pair
keys. Finished words leave the array, and only the pairs next to a merge are looked up again.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import BATCH_BYTES, limit_arrow_batch_size

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Endings that form a word with the apostrophe before them.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.int32).max
_CACHED_SYMBOLS = 1 << 17


def _bytes_to_unicode() -> list[str]:
    """How a vocabulary file spells each byte: as itself if it is visible, else as U+0100 and onwards."""
    stand_ins = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(stand_ins)
        for char in map(chr, range(0x100))
    ]


def _character_classes() -> np.ndarray:
    characters = arrays.all_characters()
    classes = np.full(len(characters), _OTHER, np.uint8)
    for kind, test in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        classes[test(characters).to_numpy(zero_copy_only=False)] = kind
    # The four information separators are spaces to Arrow, but not to Unicode.
    classes[0x1C:0x20] = _OTHER
    return classes


def _check_supported(config: dict) -> None:
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_options = ("single_word", "lstrip", "rstrip")
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), splitter.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in added_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, dropout or word marks."
        )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer as flat arrays: a few megabytes that travel with the tasks."""

    tokens: pa.Array
    special_ids: dict[bytes, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable_bytes: np.ndarray
    character_classes: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a JSON file of the tokenizers library; by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
            ).read_bytes()
        )
        _check_supported(config)
        ids = config["model"]["vocab"]
        spellings = _bytes_to_unicode()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        to_bytes = {ord(char): byte for byte, char in enumerate(spellings)}
        by_id = {number: content for content, number in special_ids.items()}
        by_id |= {
            n: token.translate(to_bytes).encode("latin-1")
            for token, n in ids.items()
            if n not in by_id
        }
        tokens = pa.array(
            [by_id.get(number, b"") for number in range(max(by_id) + 1)],
            pa.large_binary(),
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        left, right, merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).T
        ranks = np.arange(len(merged), dtype=np.int32)
        made_at = np.full(len(tokens), -1)
        np.maximum.at(made_at, merged, ranks)
        if (np.maximum(made_at[left], made_at[right]) >= ranks).any():
            raise ValueError(
                "Every merge must come after those that make its two parts."
            )
        keys = left * len(tokens) + right
        order = np.argsort(keys)

        data, offsets = arrays.flatten_to_bytes(tokens.take(merged))
        inner = np.delete(np.arange(len(data)), offsets[:-1])
        joinable = np.zeros((256, 256), bool)
        joinable[data[inner - 1], data[inner]] = True
        byte_ids = np.array([ids[char] for char in spellings], np.int32)
        return cls(
            tokens,
            special_ids,
            byte_ids,
            keys[order],
            ranks[order],
            merged,
            joinable,
            _character_classes(),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * len(self.tokens) + right
        places = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(
            self.pair_keys[places] == keys, self.pair_ranks[places], _NO_MERGE
        )


def _find_special_token_spans(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Start and end of each special token that is spelled out in a text; of several at one place, the longest."""
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    texts = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    spans = [
        match.span()
        for start, end in texts
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_word_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Where the byte-level split pattern cuts the texts.

    A word is a contraction, or a run of letters, of numbers or of other signs with one optional space before
    it, or a run of white space. Such a run leaves out its last character if anything else follows.
    """
    specials = _find_special_token_spans(vocabulary, data, offsets)
    walls = np.zeros(len(data) + 1, bool)
    walls[offsets] = walls[specials] = True
    classes = arrays.byte_classes(data, vocabulary.character_classes)
    cuts = walls.copy()
    cuts[1:-1] |= classes[1:] != classes[:-1]

    last_spaces = np.flatnonzero((classes == _SPACE) & cuts[1:] & ~walls[1:])
    cuts[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (inside := (data[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= inside
    cuts[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & cuts[:-1])
    for ending in _CONTRACTIONS:
        found = apostrophes
        for place, byte in enumerate(ending, start=1):
            found = found[~walls[found + place]]
            found = found[data[found + place] == byte]
        cuts[found + 1], cuts[found + 1 + len(ending)] = False, True

    cuts[
        arrays.concat_ranges(specials[:, 0] + 1, specials[:, 1] - specials[:, 0] - 1)
    ] = False
    return np.flatnonzero(cuts)


def _apply_merges(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    """For every byte of ``words``, the token that starts there, or -1."""
    data, offsets = arrays.flatten_to_bytes(words)
    tokens = np.full(len(data), -1, np.int32)
    symbols, places = vocabulary.byte_ids[data], np.arange(len(data), dtype=np.int32)
    # No merge can join two bytes that no token holds side by side. Cutting there shortens very long words.
    is_last = np.append(~vocabulary.joinable_bytes[data[:-1], data[1:]], True)
    is_last[offsets[1:] - 1] = True
    ranks, is_new = np.full(len(data), _NO_MERGE, np.int32), np.ones(len(data), bool)

    while len(symbols):
        stale = np.flatnonzero((is_new[:-1] | is_new[1:]) & ~is_last[:-1])
        ranks[stale] = vocabulary.ranks(symbols[stale], symbols[stale + 1])
        edges = np.append(0, np.flatnonzero(is_last) + 1)
        lowest = np.repeat(np.minimum.reduceat(ranks, edges[:-1]), np.diff(edges))
        stays = lowest != _NO_MERGE
        tokens[places[~stays]] = symbols[~stays]

        pairs = np.flatnonzero((ranks == lowest) & stays)
        # Where pairs overlap, as in 'aaa', every other one merges, from the left.
        run_starts = np.maximum.accumulate(pairs * (np.diff(pairs, prepend=-2) > 1))
        pairs = pairs[(pairs - run_starts) % 2 == 0]
        symbols[pairs] = vocabulary.merged_ids[ranks[pairs]]
        ranks[pairs], is_last[pairs], stays[pairs + 1] = (
            _NO_MERGE,
            is_last[pairs + 1],
            False,
        )
        is_new = np.zeros(len(symbols), bool)
        is_new[pairs] = True
        left = np.flatnonzero(stays)
        symbols, places, ranks, is_last, is_new = (
            part[left] for part in (symbols, places, ranks, is_last, is_new)
        )
    return tokens


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """The token ids of each text of one batch."""
    data, offsets = arrays.flatten_to_bytes(texts)
    edges = _find_word_boundaries(vocabulary, data, offsets)
    numbers, words = arrays.factorize(arrays.binary_array(data, edges))
    word_offsets = arrays.flatten_to_bytes(words)[1]
    parts = [
        _apply_merges(vocabulary, words[part])
        for part in arrays.slices(np.diff(word_offsets), _CACHED_SYMBOLS)
    ]
    tokens = np.concatenate([np.empty(0, np.int32), *parts])
    specials = pa.array(list(vocabulary.special_ids), words.type)
    for word in np.flatnonzero(pc.is_in(words, specials)):
        tokens[word_offsets[word] : word_offsets[word + 1]] = -1
        tokens[word_offsets[word]] = vocabulary.special_ids[words[word].as_py()]

    starts = np.flatnonzero(tokens >= 0)
    spelled = arrays.list_array(
        tokens[starts], np.searchsorted(starts, word_offsets)
    ).take(numbers)
    return arrays.list_array(
        spelled.values, spelled.offsets.to_numpy()[np.searchsorted(edges, offsets)]
    )


def decode_batch(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    """The text of each list of token ids of one batch."""
    ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
    known_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    data, offsets = arrays.flatten_to_bytes(vocabulary.tokens.take(known_ids))
    texts = arrays.binary_array(
        data, offsets[arrays.lengths_to_offsets(_list_lengths(token_ids))]
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """``docs`` with the token ids of each whole text, as the tokenizers library gives them. Needs no shuffle.

    Nothing is added, padded or truncated, and a special token spelled out in a text becomes its id. A null
    or empty text has no ids, equal texts have equal ids, and a column called ``ids_col`` is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        parts = arrays.slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES
        )
        return pa.concat_arrays(
            [encode_batch(vocabulary, texts[part]) for part in parts]
        )

    # Unmarked, the call would be copied into a later one that takes the ids, and every text encoded twice.
    return docs.withColumn(
        ids_col, encoded.asNondeterministic()(F.make_valid_utf8(text_col))
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with the text of each list of token ids, special tokens included.

    A null list gives the empty text. Null and unknown ids are skipped, bytes that are no UTF-8 become U+FFFD,
    and a column called ``text_col`` is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("string")
    def decoded(token_ids: pa.Array) -> pa.Array:
        parts = arrays.slices(_list_lengths(token_ids), BATCH_BYTES // 8)
        return pa.concat_arrays(
            [decode_batch(vocabulary, token_ids[part]) for part in parts]
        )

    return docs.withColumn(text_col, decoded(ids_col))


def encode_verified(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """``encode``, and whether the ``token_ids`` decode to the text as ``round_trips``. Both columns are replaced.

    One Python worker per task does both, where ``encode`` followed by ``decode`` takes two.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def verified(texts: pa.Array) -> pa.Array:
        token_ids = encode_batch(vocabulary, texts)
        round_trips = pc.equal(decode_batch(vocabulary, token_ids), texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [token_ids, round_trips], ["token_ids", "round_trips"]
        )

    @F.arrow_udf("token_ids array<int>, round_trips boolean")
    def encoded(texts: pa.Array) -> pa.Array:
        parts = arrays.slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES // 2
        )
        return pa.concat_arrays([verified(texts[part]) for part in parts])

    result = F.col("token_ids")
    is_valid = F.is_valid_utf8(F.coalesce(text_col, F.lit("")))
    both = docs.withColumn("token_ids", encoded(F.make_valid_utf8(text_col)))
    return both.withColumns(
        {
            "token_ids": result["token_ids"],
            "round_trips": result["round_trips"] & is_valid,
        }
    )
