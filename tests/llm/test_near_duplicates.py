"""Tests for similarity sketches and near-duplicate grouping, with a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_table_rows,
    with_extra_columns,
    words,
)
from weekwatch.llm import near_duplicates, queries
from weekwatch.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from weekwatch.llm.shingles import similarity_sketches


def shingle_set(text: str | None, size: int) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def reference_groups(docs: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingle_set(text, shingle_size) for _, text in docs]
    labels = np.arange(len(docs))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right)) >= 80 * max(len(left), len(right))
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                labels[labels == labels[j]] = labels[i]
    results = []
    for (doc_id, _), shingles, label in zip(docs, shingle_sets, labels, strict=True):
        min_id = min(
            (
                docs[idx][0]
                for idx in np.flatnonzero(labels == label)
                if docs[idx][0] is not None
            ),
            default=None,
        )
        results.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return results


def make_text_variants(seed: int, count: int, max_edits: int) -> list[str]:
    """Generate variants of a random text by replacing words in the original or in an earlier variant."""
    rng = random.Random(seed)
    variants = [words(rng, 120)]
    while len(variants) < count:
        variant = list(rng.choice([variants[0], rng.choice(variants)]))
        for word in words(rng, rng.randint(0, max_edits)):
            variant[rng.randrange(len(variant))] = word
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


def with_random_ids(texts: list[str]) -> list[tuple]:
    return list(
        zip(
            random.Random(0).sample(range(-100, 10_000), len(texts)), texts, strict=True
        )
    )


@pytest.mark.parametrize("size", [1, 5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    num_pairs, sketch_size = 200, 128
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, 3, size), np.uint64
    )
    sides = (hashes[:, :2], hashes[:, 1:])
    left, right = (
        similarity_sketches(side.ravel(), np.full(num_pairs, 2 * size), sketch_size)
        for side in sides
    )
    estimates = (left == right).mean(axis=1)
    assert left.max() < 2**64 - 1
    assert abs(estimates.mean() - 1 / 3) < 0.01
    assert estimates.std() < 1.2 * np.sqrt(2 / 9 / sketch_size)


@pytest.mark.parametrize(("size", "most_edits"), [(2, 9), (5, 4)])
def test_groups_match_reference_near_similarity_threshold(spark, size, most_edits):
    docs = with_random_ids(
        [
            text
            for seed in range(30)
            for text in make_text_variants(seed, 2 + seed % 12, most_edits)
        ]
    )
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs), SimilaritySettings(size)),
        reference_groups(docs, size),
    )


def test_large_candidate_groups_preserve_all_edges(
    spark, monkeypatch, large_scale_paths
):
    monkeypatch.setattr("weekwatch.llm.near_duplicates.TILE_BYTES", 8_000)
    docs = with_random_ids(make_text_variants(1, 300, 9) + [random_text(5, 40)] * 100)
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs), SimilaritySettings(2)),
        reference_groups(docs, 2),
    )


def test_texts_sharing_only_boilerplate_are_not_paired_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_BYTES", 8_000)
    captured = []
    tile_pairs = near_duplicates._tile_pairs
    monkeypatch.setattr(
        near_duplicates,
        "_tile_pairs",
        lambda members: captured.append(members) or tile_pairs(members),
    )
    texts = [f"{random_text(0, 100)} {random_text(seed, 30)}" for seed in range(1, 200)]
    docs = with_random_ids(texts + [f"{text} again" for text in texts[:5]])
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs), SimilaritySettings(2)),
        reference_groups(docs, 2),
    )
    assert captured[0].select("node").distinct().count() == 10


def test_handles_edge_cases_and_exact_threshold(spark):
    long_text = random_text(2, 150_000)
    docs = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    docs += [
        (30, "a b c d e"),
        (31, "A\tB\nC  d e f"),
        (32, "p q r s"),
        (33, "p q r s t"),
        (34, "É"),
        (35, "é"),
    ]
    docs += [
        (36, "k\xa0l"),
        (37, "k l"),
        (38, long_text),
        (39, long_text[9_000:]),
        (40, "x x"),
        (41, "x x x"),
    ]
    docs += [
        (None, "k l"),
        (None, "alone here"),
        (None, None),
        (37, "k l"),
        (37, "a b c d e"),
    ]
    assert_same_rows(
        near_duplicate_groups(make_df(spark, docs), SimilaritySettings(2)),
        reference_groups(docs, 2),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    docs = with_extra_columns(
        make_df(spark, rows), "digest node first row bytes id_key"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(3, f"{text} more"), (None, other_text), (8, None), (9, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []


def test_near_duplicate_documents_query_matches_reference(spark, small_dir):
    expected = reference_groups(
        read_table_rows(small_dir, "documents", "doc_id text"), 2
    )
    assert_same_rows(queries.near_duplicate_documents(spark, small_dir), expected)
