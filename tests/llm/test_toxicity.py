"""Tests for the string kernel and the toxicity model. All sentences, including the insults, are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_table_rows,
    with_extra_columns,
    words,
)
from weekwatch.llm.calibration import Calibration, build_calibration_features
from weekwatch.llm.queries import document_toxicity
from weekwatch.llm.sentences import split_sentences
from weekwatch.llm.string_kernel import (
    SubsequenceKernel,
    one_word_sentences,
    minimize_hinge_loss,
)
from weekwatch.llm.toxicity import (
    ToxicityTrainingSettings,
    fit_toxicity_model,
    score_toxicity,
)

INSULTS = ["dunderhead", "nincompoop", "blockhead", "numbskull"]
BENIGN_WORDS = words(random.Random(0), 400)
LABEL_SCHEMA = "doc_id bigint, toxic int"
TRAINING = ToxicityTrainingSettings(landmarks=96, passes=3)


def random_sentence(rng: random.Random, *extra_words: str) -> str:
    tokens = [*rng.choices(BENIGN_WORDS, k=9), *extra_words]
    rng.shuffle(tokens)
    return " ".join(tokens).capitalize() + "."


def make_labelled_documents() -> list[tuple[int, str, int]]:
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        toxic = doc_id % 4 == 0
        sentences = [
            *(random_sentence(rng) for _ in range(4)),
            random_sentence(rng, *rng.sample(INSULTS, toxic)),
        ]
        rng.shuffle(sentences)
        rows.append((doc_id, " ".join(sentences), int(toxic)))
    return rows


def fit_model(spark, rows, settings=TRAINING):
    docs = make_df(spark, [row[:2] for row in rows])
    labels = make_df(spark, [row[::2] for row in rows], LABEL_SCHEMA)
    return fit_toxicity_model(docs, labels, settings)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_labelled_documents())


def score_texts(spark, model, texts) -> list[float]:
    return [
        row[2]
        for row in sorted(
            rows_of(score_toxicity(make_df(spark, enumerate(texts)), model))
        )
    ]


def reference_similarity(kernel: SubsequenceKernel, left: bytes, right: bytes) -> float:
    def extract_features(word: bytes) -> Counter:
        symbols = b"\0" + word + b"\0"
        features = Counter()
        for indices in combinations(
            range(len(symbols)), min(kernel.length, len(symbols))
        ):
            if (
                skipped := indices[-1] - indices[0] + 1 - len(indices)
            ) <= kernel.most_skipped:
                features[bytes(symbols[index] for index in indices)] += (
                    kernel.decay**skipped
                )
        return features

    left_vec = extract_features(left)
    right_vec = extract_features(right)
    return (
        sum(left_vec[key] * right_vec[key] for key in left_vec)
        / math.hypot(*left_vec.values())
        / math.hypot(*right_vec.values())
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(3, 1, 0.5)])
def test_kernel_matches_brute_force_subsequence_sum(kernel):
    vocab = sorted(
        {
            word.encode()
            for word in ["a", "abcabcabcabcabcabc", *words(random.Random(2), 40, "abc")]
        }
    )
    expected = np.array(
        [
            [reference_similarity(kernel, left, right) for right in vocab]
            for left in vocab
        ]
    )
    vocab_array = pa.array(vocab)
    coefficients = np.linspace(-1, 1, len(vocab))
    assert np.allclose(
        np.vstack(list(kernel.likeness(one_word_sentences(vocab_array), vocab_array))),
        expected,
        atol=1e-3,
    )
    assert np.allclose(
        kernel.weighted_likeness(vocab_array, coefficients)(vocab_array),
        expected @ coefficients,
        atol=1e-3,
    )


def test_fitted_weights_minimize_hinge_loss():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(300, 6))
    features *= np.sign(features[:, 0] + 0.3 * rng.normal(size=300))[:, None]
    weights = minimize_hinge_loss(features, cost=0.5)
    assert np.allclose(
        weights, 0.5 * np.clip(1 - features @ weights, 0, 1) @ features, atol=0.05
    )


def test_split_sentences_covers_every_word():
    sentences = split_sentences(
        pa.array(["One T.w*o! t h r e e\nfour", None, "...", "x" * 27])
    )
    tokens = sentences.words.take(sentences.members).to_pylist()
    actual = [
        sorted(tokens[start:end])
        for start, end in zip(sentences.offsets, sentences.offsets[1:], strict=False)
    ]
    assert actual == [
        [b"one", b"two"],
        [b"three"],
        [b"four"],
        [b"x" * 18],
    ] and sentences.texts.tolist() == [0, 0, 0, 3]


def test_calibration_features_capture_top_margins_and_text_length():
    features = build_calibration_features(
        np.array([0.5, -2.0, 3.0, -0.5, 0.25]),
        np.array([0, 0, 0, 0, 2]),
        3,
        no_sentence=-1.5,
    )
    assert np.allclose(
        features,
        [[3, 1.5, 0.5, math.log(5)], [-1.5, 0, 0, 0], [0.25, 0, 0, math.log(2)]],
    )


def test_calibration_reduces_errors_and_is_robust_to_padding():
    rng = np.random.default_rng(6)
    toxic = np.arange(2000) % 8 == 0
    text_indices = np.repeat(np.arange(2000), rng.choice([4, 30, 600], 2000))
    margins = rng.normal(-1, 0.33, len(text_indices)) + 2.2 * (
        toxic[text_indices] & (rng.random(len(text_indices)) < 0.6)
    )
    features = build_calibration_features(margins, text_indices, 2000, -1.0)
    fitted = Calibration.fit(features[:1000], toxic[:1000])
    errors_before, errors_after = (
        ((calibration.scores(features) >= 0.5) != toxic)[1000:].sum()
        for calibration in (Calibration(), fitted)
    )
    assert errors_after < errors_before / 5
    padded_features = build_calibration_features(
        np.append(np.full(10**5, -1.0), 1.0), np.zeros(10**5 + 1, int), 1, -1.0
    )
    assert fitted.scores(padded_features) >= 0.5


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    rng = random.Random(4)
    obfuscated = [
        "DUNDERHEAD",
        "nin.com*poop",
        "b l o c k h e a d",
        "numbbskull",
        "dunderhxead",
        "nincmpoop",
    ]
    assert (
        min(
            score_texts(
                spark, model, [random_sentence(rng, word) for word in obfuscated]
            )
        )
        >= 0.5
    )
    assert (
        max(score_texts(spark, model, [random_sentence(rng) for _ in range(200)])) < 0.5
    )


def test_long_text_is_not_truncated(spark, model):
    clean_sentence = random_sentence(random.Random(5)) + " "
    clean_score, toxic_score = score_texts(
        spark,
        model,
        [clean_sentence * 30_000, clean_sentence * 30_000 + "You numbskull."],
    )
    assert clean_score < 0.5 <= toxic_score


def test_scoring_preserves_columns_for_edge_case_and_duplicate_rows(spark, model):
    docs = with_extra_columns(
        make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "row score predicted",
    )
    scored = score_toxicity(docs, model)
    assert scored.columns == [
        "doc_id",
        "text",
        "row",
        "tags",
        "odd.name",
        "score",
        "predicted",
    ]
    rows = rows_of(scored.select("text", "score", "predicted"))
    assert len(rows) == 2 * len(set(rows)) and all(
        0 <= score < 0.5 and not predicted for _, score, predicted in rows
    )
    assert score_toxicity(make_df(spark, []), model).isEmpty()


def test_training_ignores_row_order_duplicates_and_nulls(spark, model):
    rows = make_labelled_documents()
    refitted = fit_model(
        spark,
        [
            *reversed(rows),
            *rows[:50],
            (None, "numbskull", 0),
            (700, None, 1),
            (701, "x", None),
        ],
    )
    assert refitted.landmarks == model.landmarks and np.allclose(
        refitted.coefficients, model.coefficients, atol=1e-3
    )


@pytest.mark.parametrize("rows", [[], [(1, "All is well.", 0), (2, "?!", 1)]])
def test_model_trained_without_toxic_words_predicts_clean(spark, rows):
    assert (
        max(score_texts(spark, fit_model(spark, rows), ["You numbskull.", None])) < 0.5
    )


def test_recall_and_specificity_on_held_out_documents(spark, large_dir):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id toxic"))
    rows = rows_of(document_toxicity(spark, large_dir))
    assert len(rows) == len(read_table_rows(large_dir, "documents", "doc_id"))
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    )
    recall, specificity = (
        confusion[label, label] / (confusion[label, 0] + confusion[label, 1])
        for label in (1, 0)
    )
    assert recall > 0.9 and specificity > 0.97
