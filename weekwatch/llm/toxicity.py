"""Toxicity classification using a sentence-level SVM with a string kernel robust to gaps and inserted characters.

A text is scored by its most toxic sentences. A labelled text may be one sentence or a whole document. A clean label
applies to every sentence and a toxic label to at least one, so training alternates as in multiple-instance learning
(Andrews et al., 2003): tasks select each text's most toxic sentences under the current model, and the SVM is refitted
to them. Landmarks are single words, initially those that best distinguish the toxic texts. Each later pass adds words
that the SVM still misclassifies. A final pass fits the ``calibration`` that converts margins into a score per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import (
    limit_arrow_batch_size,
    map_chunks,
    map_chunks_with_state,
)
from weekwatch.llm.calibration import Calibration, build_calibration_features
from weekwatch.llm.frames import nest_columns, stored, unnest_columns
from weekwatch.llm.sentences import Sentences, split_sentences
from weekwatch.llm.string_kernel import (
    SubsequenceKernel,
    WeightFunction,
    quantize,
    fit_svm,
)
from weekwatch.models.vectors import as_lists, as_matrix

# Maximum sentences per toxic text in each pass, and candidate words per landmark in the first pass.
_MAX_EXAMPLES_PER_TEXT = 3
_CANDIDATES_PER_LANDMARK = 16
_NOISE_SYMBOL = b"*"
_CHUNK_BYTES = 512 << 10
_MAX_CACHED_WORDS = 200_000
_EXAMPLE_SCHEMA = "text_key bigint, place bigint, toxic boolean, margin double, lead binary, words array<binary>"


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Hyperparameters for training the toxicity model.

    ``sample_rows`` caps the number of labelled training texts. Tasks read them in full, and each pass collects at
    most three sentences per text. ``cost`` is the margin violation penalty. It is divided by the square root of the
    number of texts, so larger training sets require more evidence per word.
    """

    sample_rows: int = 10_000
    landmarks: int = 768
    passes: int = 4
    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 30.0
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is ``bias`` plus its landmark similarities weighted by ``coefficients``."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float
    calibration: Calibration = Calibration()

    def weigher(self) -> WeightFunction:
        """Return a function that computes each word's contribution to a sentence's margin."""
        return self.kernel.weighted_likeness(self.landmarks, self.coefficients)

    def evidence(
        self, texts: pa.Array | pa.ChunkedArray, weigh: WeightFunction
    ) -> np.ndarray:
        """Return the ``calibration`` input features for each text."""
        sentences = split_sentences(texts)
        return build_calibration_features(
            sentences.totals(weigh(sentences.words)) + self.bias,
            sentences.texts,
            len(texts),
            self.bias,
        )


class _WordWeightCache:
    """Per-task cache for a model's ``weigher``. Stores the first words seen, which tend to be the frequent ones."""

    def __init__(self, model: ToxicityModel):
        self._weigh, self._known = model.weigher(), {}

    def __call__(self, words: pa.Array) -> np.ndarray:
        keys = words.to_numpy(zero_copy_only=False)
        weights = np.fromiter(
            map(self._known.get, keys, repeat(np.nan)), float, len(keys)
        )
        misses = np.flatnonzero(np.isnan(weights))
        weights[misses] = self._weigh(words.take(misses))
        to_cache = misses[: _MAX_CACHED_WORDS - len(self._known)]
        self._known.update(zip(keys[to_cache], weights[to_cache].tolist(), strict=True))
        return weights


def _chunk_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[slice]:
    return arrays.slices(pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicityTrainingSettings
) -> DataFrame:
    """Sample the texts of at most ``sample_rows`` labelled ids.

    Only the sampled ids are broadcast, so texts outside the sample are never shuffled.
    """
    labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    matched_labels = labels.join(docs.select("id").distinct(), "id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("id", F.lit(settings.seed)), "id"
    ).limit(settings.sample_rows)
    texts = (
        docs.dropna()
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    distinct_texts = (
        texts.coalesce(num_partitions)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .coalesce(num_partitions)
    )
    return stored(
        distinct_texts.select(F.xxhash64("text").alias("text_key"), "toxic", "text"),
        "toxicity-sample",
    )


def _count_words(texts: pa.Table) -> pa.Table:
    sentences = split_sentences(texts["text"])
    text_word_pairs = np.sort(
        (np.repeat(sentences.texts, np.diff(sentences.offsets)) << 32)
        | sentences.members
    )
    text_word_pairs = text_word_pairs[arrays.run_start_mask(text_word_pairs)]
    word_ids = text_word_pairs & 0xFFFFFFFF
    is_toxic = texts["toxic"].to_numpy()[text_word_pairs >> 32]
    return pa.table(
        {
            "word": sentences.words,
            "texts": np.bincount(word_ids),
            "toxic": np.bincount(word_ids, is_toxic),
        }
    )


def _find_candidate_words(sample: DataFrame, max_words: int) -> pa.Table:
    """Return the top words, ranked by the Wilson lower bound on the fraction of their texts that are toxic."""
    counts = map_chunks(
        sample, _count_words, "word binary, texts double, toxic double", _CHUNK_BYTES
    )
    totals = (
        counts.groupBy("word")
        .agg(F.sum("texts").alias("n"), F.sum("toxic").alias("k"))
        .filter("k > 0")
    )
    lower_bounds = totals.selectExpr(
        "word", "(k + 2 - 2 * sqrt(k * (n - k) / n + 1)) / (n + 4) AS share"
    )
    return lower_bounds.orderBy(F.desc("share"), "word").limit(max_words).toArrow()


def _initial_word_weights(suspects: pa.Table, words: pa.Array) -> np.ndarray:
    """Estimate initial word weights, scaled steeply so that one high-confidence word outweighs many common ones."""
    indices = pc.index_in(words, suspects["word"].combine_chunks().cast(words.type))
    return quantize(2 * suspects["share"].take(indices).fill_null(0).to_numpy() ** 4)


def _select_most_toxic_sentences(
    texts: pa.Table, weigh: WeightFunction, bias: float
) -> pa.Table:
    """Select each text's highest-margin sentence, plus additional positive-margin sentences from toxic texts.

    The ``lead`` column holds each sentence's highest-weighted word.
    """
    sentences = split_sentences(texts["text"])
    weights = weigh(sentences.words)
    margins = sentences.totals(weights) + bias
    is_toxic = texts["toxic"].to_numpy()[sentences.texts]
    ranks = np.arange(len(margins)) - np.searchsorted(sentences.texts, sentences.texts)
    margin_order = np.lexsort((-margins, sentences.texts))
    selected = margin_order[
        (ranks == 0)
        | ((ranks < _MAX_EXAMPLES_PER_TEXT) & is_toxic & (margins[margin_order] > 0))
    ]

    sizes = np.diff(sentences.offsets)[selected]
    word_ids = sentences.members[
        arrays.concat_ranges(sentences.offsets[selected], sizes)
    ]
    offsets = arrays.lengths_to_offsets(sizes)
    lexical_ranks = pc.rank(sentences.words.take(word_ids), tiebreaker="min").to_numpy()
    weight_order = np.lexsort(
        (lexical_ranks, -weights[word_ids], np.repeat(np.arange(len(selected)), sizes))
    )
    words = sentences.words.take(word_ids[weight_order])
    return pa.table(
        {
            "text_key": texts["text_key"].take(sentences.texts[selected]),
            "place": ranks[selected],
            "toxic": is_toxic[selected],
            "margin": margins[selected],
            "lead": words.take(offsets[:-1]),
            "words": arrays.list_array(words, offsets),
        }
    )


def _extend_landmarks(
    landmarks: pa.Array, examples: pa.Table, target_size: int
) -> pa.Array:
    """Extend ``landmarks`` up to ``target_size`` with the ``lead`` words that have the largest total margin loss."""
    margins = examples["margin"].to_numpy()
    losses = quantize(
        np.clip(1 - np.where(examples["toxic"].to_numpy(), margins, -margins), 0.01, 2)
    )
    candidates = pa.table({"lead": examples["lead"], "loss": losses})
    loss_by_word = (
        candidates.filter(pc.invert(pc.is_in(candidates["lead"], landmarks)))
        .group_by("lead")
        .aggregate([("loss", "sum")])
    )
    new_landmarks = loss_by_word.sort_by(
        [("loss_sum", "descending"), ("lead", "ascending")]
    )["lead"][: target_size - len(landmarks)]
    return pa.concat_arrays([landmarks, new_landmarks.combine_chunks()])


def _deduplicate_examples(examples: pa.Table) -> pa.Table:
    ordered = examples.sort_by([("text_key", "ascending"), ("place", "ascending")])
    return ordered.filter(
        arrays.run_start_mask(ordered["text_key"].to_numpy())
        | arrays.run_start_mask(ordered["place"].to_numpy())
    )


def _obfuscate_examples(examples: pa.Table) -> pa.Table:
    """Return augmented copies of the examples with a noise symbol inserted into the ``lead`` word.

    The margin must also hold for these virtual examples (Schoelkopf et al., 1996).
    """
    sentences = []
    for key, (lead, *other_words) in zip(
        examples["text_key"].to_pylist(), examples["words"].to_pylist(), strict=True
    ):
        insert_at = 1 + key % max(len(lead) - 1, 1)
        sentences.append(
            [lead[:insert_at] + _NOISE_SYMBOL + lead[insert_at:], *other_words]
        )
    return examples.drop_columns("words").append_column(
        "words", pa.array(sentences, examples["words"].type)
    )


def _compute_evidence(
    chunks: Iterator[pa.Table], model: ToxicityModel
) -> Iterator[pa.Table]:
    weigh = _WordWeightCache(model)
    for texts in (
        chunk[chunk_slice]
        for chunk in chunks
        for chunk_slice in _chunk_slices(chunk["text"])
    ):
        yield texts.append_column(
            "evidence", as_lists(model.evidence(texts["text"], weigh))
        )


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the model's calibration. Texts stay on the executors, and only a few features per text are collected."""
    compute_features = partial(_compute_evidence, model=model)
    rows = map_chunks_with_state(
        sample,
        compute_features,
        "text_key bigint, toxic boolean, evidence array<double>",
    ).toArrow()
    rows = rows.sort_by("text_key")
    return replace(
        model,
        calibration=Calibration.fit(
            as_matrix(rows["evidence"]), rows["toxic"].to_numpy()
        ),
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the labelled texts in ``docs``. Any label other than 0 or false means toxic.

    Null ids, labels and texts are ignored, as are texts with no words. Duplicate ids use their lexicographically
    smallest text, identical texts are deduplicated, and conflicting labels resolve to toxic. If no toxic text contains
    a word (e.g. empty input), the model predicts clean for everything. For a given seed, the result is independent
    of row order.
    """
    docs = docs.select(
        docs[id_col].alias("id"), F.make_valid_utf8(docs[text_col]).alias("text")
    )
    labels = labels.select(
        labels[id_col].alias("id"), labels[label_col].cast("boolean").alias("toxic")
    )
    sample = _sample_labelled_texts(docs, labels, settings)
    kernel = settings.kernel
    model = ToxicityModel(kernel, pa.array([], pa.binary()), np.empty(0), -1.0)
    weigh = partial(
        _initial_word_weights,
        _find_candidate_words(sample, _CANDIDATES_PER_LANDMARK * settings.landmarks),
    )
    negatives = []
    for pass_index in range(settings.passes):
        select_sentences = partial(
            _select_most_toxic_sentences, weigh=weigh, bias=model.bias
        )
        selected = map_chunks(
            sample, select_sentences, _EXAMPLE_SCHEMA, _CHUNK_BYTES
        ).toArrow()
        positives = _deduplicate_examples(selected.filter(selected["toxic"]))
        if not len(positives):
            break
        num_landmarks = settings.landmarks * (pass_index + 2) // (settings.passes + 1)
        landmarks = _extend_landmarks(
            model.landmarks, selected if pass_index else positives, num_landmarks
        )
        negatives.append(selected.filter(pc.invert(selected["toxic"])))
        examples = pa.concat_tables(
            [
                positives,
                _obfuscate_examples(positives),
                _deduplicate_examples(pa.concat_tables(negatives)),
            ]
        )
        signed_labels = np.where(examples["toxic"].to_numpy(), 1, -1)
        cost = settings.cost / len(selected) ** 0.5
        svm_params = fit_svm(
            kernel, examples["words"].combine_chunks(), signed_labels, landmarks, cost
        )
        model = ToxicityModel(kernel, landmarks, *svm_params)
        weigh = model.weigher()
    return _calibrate_model(model, sample) if len(model.landmarks) else model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label (1 if ``score >= 0.5``, else 0) to ``docs``.

    Existing columns with those names are replaced. Null texts and texts with no words score as an empty sentence.
    Identical texts get identical scores, long texts are not truncated, and empty input returns an empty DataFrame.
    No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weigh = _WordWeightCache(model)
        for texts in batches:
            for chunk_slice in _chunk_slices(texts):
                yield pa.array(
                    model.calibration.scores(model.evidence(texts[chunk_slice], weigh))
                )

    scored = nest_columns(docs, score=score_texts(F.make_valid_utf8(text_col)))
    return unnest_columns(
        scored.withColumn("predicted", F.expr("int(score >= 0.5)")),
        "score",
        "predicted",
    )
