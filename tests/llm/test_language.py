"""Tests for language identification, using a reference implementation and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from weekwatch.llm import queries
from weekwatch.llm.language import PENALTY, fit_language_model, identify_language

ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "кошаab"}
LABELLED_TEXTS = [
    (language, random_text(seed, 60 - 10 * index, letters))
    for index, (language, letters) in enumerate(ALPHABETS.items())
    for seed in range(4)
]
SCRIPT_SAMPLES = [("jp", "日本語のだけ"), ("gr", "αβγδε")]
LABELLED_SCHEMA = "lang string, text string"


def features(word: str, length: int) -> list[str]:
    padded = f" {word} "
    ngrams = [
        padded[start : start + length] for start in range(len(padded) - length + 1)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


def reference_predictions(texts: list[str | None]) -> list[tuple]:
    def tokenize(text: str) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}]+", text.lower())

    counts = defaultdict(Counter)
    for language, text in LABELLED_TEXTS:
        for length in range(6):
            counts[language, length].update(
                feature for word in tokenize(text) for feature in features(word, length)
            )

    def score_word(word: str, language: str) -> float:
        for length in (0, 5, 4, 3, 2, 1):
            freqs = counts[language, length]
            if known := [
                f
                for f in features(word, length)
                if any(f in counts[lang, length] for lang in ALPHABETS)
            ]:
                return fmean(
                    PENALTY + math.log10(freqs[f] / freqs.total()) if f in freqs else 0
                    for f in known
                )
        return 0

    def predict(text: str | None) -> tuple:
        if not regex.search(r"\p{L}", text or ""):
            return text, "und", 0.0
        likelihoods = {
            lang: 10 ** fmean(score_word(word, lang) for word in tokenize(text))
            for lang in ALPHABETS
        }
        return (
            text,
            max(likelihoods, key=likelihoods.get),
            max(likelihoods.values()) / sum(likelihoods.values()),
        )

    return [predict(text) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "words without a label"), ("dd", None), ("dd", "123")]
    return fit_language_model(
        with_extra_columns(
            make_df(spark, LABELLED_TEXTS + invalid_rows, LABELLED_SCHEMA),
            "feature uses length",
        )
    )


def test_scores_match_reference_backoff_model(spark, model):
    unseen_texts = [
        random_text(seed, seed % 7 + 1, letters)
        for seed in range(10, 40)
        for letters in (*ALPHABETS.values(), "cdxy")
    ]
    texts = [
        *unseen_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LABELLED_TEXTS[0][1].upper(),
        "日本語",
        "́",
        "xxhxx",
        "КОШКА",
    ]
    predictions = identify_language(
        make_df(spark, [(None, text) for text in texts]), model
    )
    assert_same_rows(predictions.drop("doc_id"), reference_predictions(texts))


def test_prediction_uses_full_text(spark, model):
    text = f"{random_text(1, 50_000, ALPHABETS['aa'])} {random_text(2, 150_000, ALPHABETS['bb'])}"
    assert (
        identify_language(make_df(spark, [(1, text)]), model).first().lang_pred == "bb"
    )


def test_fits_and_predicts_long_text_without_spaces(spark):
    unspaced_rows = [
        (lang, random_text(seed, 100_000, letters).replace(" ", ""))
        for seed in (1, 2)
        for lang, letters in SCRIPT_SAMPLES
    ]
    fitted_model = fit_language_model(
        make_df(spark, unspaced_rows[:2], LABELLED_SCHEMA)
    )
    assert (
        identify_language(
            make_df(spark, unspaced_rows[2:], LABELLED_SCHEMA), fitted_model
        )
        .filter("lang = lang_pred")
        .count()
        == 2
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, model):
    docs = with_extra_columns(make_df(spark, [(1, "кошка")]), "row prediction score")
    assert rows_of(
        identify_language(docs, model).select("prediction", "lang_pred")
    ) == [("own prediction", "cc")]
    assert identify_language(docs.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    predictions = identify_language(
        make_df(spark, [(1, "some words"), (2, None)]), empty_model
    )
    assert rows_of(predictions.select("lang_pred", "score")) == [("und", 0.0)] * 2


def test_sampling_bounds_model_size_and_preserves_accuracy(spark):
    skewed_rows = [
        *[LABELLED_TEXTS[0]] * 500,
        *(("aa", random_text(seed, 60, ALPHABETS["aa"])) for seed in range(200, 700)),
    ]
    small_model = fit_language_model(
        make_df(spark, LABELLED_TEXTS + skewed_rows, LABELLED_SCHEMA),
        sample_bytes=3 * 600,
    )
    vocab = {word.decode() for word in small_model.features[0].to_pylist()}
    sampled = {
        (language, text)
        for language, text in LABELLED_TEXTS + skewed_rows
        if vocab.issuperset(text.split())
    }
    assert Counter(language for language, _ in sampled) == dict.fromkeys(ALPHABETS, 2)
    assert vocab == {word for _, text in sampled for word in text.split()}
    held_out_df = make_df(
        spark,
        [(lang, random_text(99, 50, letters)) for lang, letters in ALPHABETS.items()],
        LABELLED_SCHEMA,
    )
    assert (
        identify_language(held_out_df, small_model)
        .filter("lang != lang_pred")
        .isEmpty()
    )


def test_document_languages_query_held_out_accuracy(spark, small_dir):
    labels = dict(read_table_rows(small_dir, "documents", "doc_id lang"))
    predictions = rows_of(queries.document_languages(spark, small_dir))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0) and 0 <= score <= 1
        for doc_id, held_out, _, score in predictions
    )
    assert (
        fmean(
            language == labels[doc_id]
            for doc_id, held_out, language, _ in predictions
            if held_out
        )
        > 0.97
    )
