"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word is a lowercased run of letters and combining marks. A word in any language's vocabulary is scored by its
log frequency in each language. An out-of-vocabulary word is padded with a space on each side and scored by the mean
over its longest known n-grams. Each text is assigned the language with the highest mean word score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import BATCH_BYTES, limit_arrow_batch_size, map_chunks
from weekwatch.llm.frames import nest_columns, stored, unnest_columns
from weekwatch.operators.joins import skew_safe_join

UNDETERMINED = "und"
# Smoothing: a feature unseen in a language is assigned a frequency of 10 ** -PENALTY.
PENALTY = 7.0

_WORD = 0
# Per-row overhead added to each text's size, so the byte budget also bounds the sample's row count.
_ROW_BYTES = 128
_MARK, _LETTER = 1, 2
_COUNTS_SCHEMA = "lang string, length int, feature string, uses bigint"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model. ``features[0]`` holds the known words and ``features[n]`` the n-grams.

    ``gains[language]`` holds indices into the concatenated feature arrays, and the amount by which each feature's
    log10 frequency in that language exceeds ``-PENALTY``. The language with the most training words comes first.
    """

    features: list[pa.Array]
    gains: dict[str, tuple[np.ndarray, np.ndarray]]


def _character_classes() -> np.ndarray:
    characters = arrays.all_characters()
    is_mark = pc.match_substring_regex(characters, r"\p{M}")
    is_letter = pc.utf8_is_alpha(characters)
    return np.select(
        [np.asarray(is_letter), np.asarray(is_mark)], [_LETTER, _MARK]
    ).astype(np.uint8)


def _words(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts``, returning all words and the word count per text. A text with no letters yields no words."""
    data, offsets = arrays.flatten_to_bytes(pc.utf8_lower(texts))
    byte_classes = arrays.byte_classes(data, classes)
    lengths = np.diff(offsets)
    has_letter = (
        np.maximum.reduceat(np.append(byte_classes, np.uint8(0)), offsets[:-1])
        == _LETTER
    )
    return arrays.extract_words(
        data, offsets, (byte_classes > 0) & np.repeat(has_letter, lengths)
    )


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded ``words`` and the word index of each n-gram."""
    space, separator = (pa.scalar(value, words.type) for value in (b" ", b""))
    data, offsets = arrays.flatten_to_bytes(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    char_offsets = arrays.character_offsets(data)
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts) - length + 1, 0)
    starts = arrays.concat_ranges(word_starts[:-1], counts)
    ngrams = arrays.substrings(
        data, char_offsets[starts], char_offsets[starts + length] - char_offsets[starts]
    )
    return ngrams, np.repeat(np.arange(len(words)), counts)


def _group_by_language(table: pa.Table) -> Iterator[tuple[pa.Scalar, pa.Table]]:
    return (
        (lang, table.filter(pc.equal(table["lang"], lang)))
        for lang in table["lang"].unique()
    )


def _build_count_table(
    lang: pa.Scalar, length: int, features: pa.Array, weights: np.ndarray | None = None
) -> pa.Table:
    codes, uniques = arrays.factorize(features)
    labels = {
        "lang": pa.repeat(lang, len(uniques)),
        "length": pa.repeat(length, len(uniques)),
    }
    return pa.table(
        labels
        | {"feature": uniques, "uses": np.bincount(codes, weights).astype(np.int64)}
    )


def _count_words(labelled: pa.Table, classes: np.ndarray) -> pa.Table:
    tables = [
        _build_count_table(lang, _WORD, _words(group["text"], classes)[0])
        for lang, group in _group_by_language(labelled)
    ]
    return pa.concat_tables(tables)


def _count_ngrams(words: pa.Table, longest: int) -> pa.Table:
    tables = []
    for (lang, group), length in product(
        _group_by_language(words), range(1, longest + 1)
    ):
        ngrams, word_indices = _extract_ngrams(group["feature"], length)
        tables.append(
            _build_count_table(
                lang, length, ngrams, group["uses"].to_numpy()[word_indices]
            )
        )
    return pa.concat_tables(tables)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.filter("feature != ' '")
        .groupBy("lang", "length", "feature")
        .agg(F.sum("uses").alias("uses"))
    )


def _sample_per_language(texts: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts in hash order until each language fills an equal share of ``sample_bytes``.

    To avoid sorting the texts, the cutoff comes from a histogram in which each bucket grows the sample by about 1%.
    """
    texts = texts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("lang", "text"), 1)
    )
    texts = texts.withColumn("step", F.floor(100 * F.log1p("draw")))
    sizes = texts.selectExpr(
        "lang", "draw", "step", f"octet_length(text) + {_ROW_BYTES}L AS bytes"
    ).distinct()
    histogram = stored(
        sizes.groupBy("lang", "step").agg(F.sum("bytes").alias("bytes")), "sample-steps"
    )
    bytes_per_lang = max(
        sample_bytes // max(histogram.select("lang").distinct().count(), 1), 1
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("step")
    ) - F.col("bytes")
    sampled_buckets = histogram.withColumn("before", preceding_bytes).filter(
        F.col("before") < bytes_per_lang
    )
    cutoffs = stored(
        sampled_buckets.groupBy("lang").agg(F.max("step").alias("last_step")),
        "sample-cuts",
    )
    return (
        skew_safe_join(texts, cutoffs, ["lang"])
        .filter("step <= last_step")
        .select("lang", "text")
        .distinct()
    )


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_ngram_length: int = 5,
    sample_bytes: int = 24 << 20,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of full texts with a non-null language, without pruning features.

    ``sample_bytes`` limits the training sample and therefore the model size. Each language gets an equal share,
    which it may exceed by its last text or by about 1%. Duplicate rows are counted once. If there are no labelled
    words (e.g. the input is empty), the model contains no languages.
    """
    texts = labelled.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    sample = _sample_per_language(texts.dropna(), sample_bytes)
    count_words = partial(_count_words, classes=_character_classes())
    words = stored(
        _sum_counts(map_chunks(sample, count_words, _COUNTS_SCHEMA)), "word-counts"
    )
    ngrams = _sum_counts(
        map_chunks(
            words,
            partial(_count_ngrams, longest=max_ngram_length),
            _COUNTS_SCHEMA,
            BATCH_BYTES // 2,
        )
    )
    counts = words.union(ngrams).toArrow()
    totals = (
        counts.group_by(["lang", "length"])
        .aggregate([("uses", "sum")])
        .rename_columns({"uses_sum": "total"})
    )
    stats = counts.join(totals, ["lang", "length"], use_threads=False)
    stats = stats.sort_by(
        [("length", "ascending"), ("total", "descending"), ("lang", "ascending")]
    )

    features, feature_ids = [], []
    for length in range(max_ngram_length + 1):
        feature_values = (
            stats["feature"]
            .filter(pc.equal(stats["length"], length))
            .cast(pa.large_binary())
        )
        codes, uniques = arrays.factorize(feature_values.combine_chunks())
        feature_ids.append(codes + sum(map(len, features)))
        features.append(uniques)
    feature_ids = np.concatenate(feature_ids)
    gains = np.maximum(
        PENALTY + np.log10(stats["uses"].to_numpy() / stats["total"].to_numpy()), 0
    )
    codes, languages = arrays.factorize(stats["lang"].combine_chunks())
    gains_by_lang = {
        lang: (feature_ids[codes == i], gains[codes == i])
        for i, lang in enumerate(languages.to_pylist())
    }
    return LanguageModel(features, gains_by_lang)


def _match_features(
    model: LanguageModel, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired word and feature indices, matching the whole word or backing off to its longest known n-grams."""
    feature_offsets = arrays.lengths_to_offsets(
        [len(features) for features in model.features]
    )
    unmatched = np.ones(len(words), bool)
    word_ids = []
    feature_ids = []
    for length in (_WORD, *range(len(model.features) - 1, 0, -1)):
        pending = np.flatnonzero(unmatched)
        candidates, parents = (
            (words, pending)
            if length == _WORD
            else _extract_ngrams(words.take(pending), length)
        )
        vocab_indices = (
            pc.index_in(candidates, model.features[length]).fill_null(-1).to_numpy()
        )
        word_ids.append(pending[parents[vocab_indices >= 0]])
        feature_ids.append(feature_offsets[length] + vocab_indices[vocab_indices >= 0])
        unmatched[word_ids[-1]] = False
        if not unmatched.any():
            break
    return np.concatenate(word_ids), np.concatenate(feature_ids)


def _predict(model: LanguageModel, texts: pa.Array, classes: np.ndarray) -> pa.Array:
    words, word_counts = _words(texts, classes)
    codes, uniques = arrays.factorize(words)
    word_ids, feature_ids = _match_features(model, uniques)
    feature_counts = np.maximum(np.bincount(word_ids, minlength=len(uniques)), 1)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    mean_gains = np.zeros((max(len(model.gains), 1), len(texts)))
    for lang_index, (lang_feature_ids, gains) in enumerate(model.gains.values()):
        feature_gains = np.bincount(
            lang_feature_ids, gains, sum(map(len, model.features))
        )
        word_gains = (
            np.bincount(word_ids, feature_gains[feature_ids], len(uniques))
            / feature_counts
        )
        mean_gains[lang_index] = np.bincount(
            text_indices, word_gains[codes], len(texts)
        ) / np.maximum(word_counts, 1)

    is_scorable = (word_counts > 0) & bool(model.gains)
    predictions = pa.array([UNDETERMINED, *model.gains]).take(
        is_scorable * (mean_gains.argmax(axis=0) + 1)
    )
    scores = is_scorable / (10 ** (mean_gains - mean_gains.max(axis=0))).sum(axis=0)
    return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each full text in ``docs``, replacing any columns with those names.

    ``score`` is the predicted language's normalized likelihood for the text's average word: near 1 for clean text,
    lower for mixed or unknown languages. Ties go to the language with the most training words. Null texts and texts
    with no letters get ``und`` with score 0, as do all texts if the model has no languages. Empty input produces
    empty output. No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    classes = _character_classes()

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = arrays.slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES // 2
        )
        return pa.concat_arrays(
            [_predict(model, texts[chunk], classes) for chunk in chunks]
        )

    predictions = nest_columns(
        docs, prediction=predict_language(F.make_valid_utf8(text_col))
    )
    return unnest_columns(
        predictions.select("row", "prediction.*"), "lang_pred", "score"
    )
