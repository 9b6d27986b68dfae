"""Tests for the communication matrix (row counts per partition and segment) and for shuffling rows into shards."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_table_rows,
    with_extra_columns,
)
from weekwatch.llm import queries
from weekwatch.llm.sharding import (
    draw_hypergeometric,
    allocate_partition_rows,
    shuffle_into_shards,
)


def round_robin_positions(num_rows: int, shards: int) -> list[tuple]:
    return [(i % shards, i // shards) for i in range(num_rows)]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 0, 5, 2])
    trials = 20_000
    frequencies = Counter(
        tuple(draw_hypergeometric(rng, sizes, 4)) for _ in range(trials)
    )
    for counts, observed in frequencies.items():
        expected = trials * math.prod(map(math.comb, sizes, counts)) / math.comb(10, 4)
        assert sum(counts) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_per_partition_allocations_form_consistent_matrix_at_scale():
    partition_sizes = np.array([7 * 10**11, 0, 5, 10**11, 2 * 10**11 - 5])
    segment_sizes = np.full(8, 10**12 // 8)
    matrix = np.array(
        [
            allocate_partition_rows(3, partition_sizes, segment_sizes, partition)
            for partition in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (
        matrix.sum(axis=1).tolist() == partition_sizes.tolist()
        and matrix.sum(axis=0).tolist() == segment_sizes.tolist()
    )


@pytest.mark.parametrize(("rows", "shards"), [(0, 3), (2, 5), (10_007, 3), (50, 1)])
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, rows, shards):
    sharded = rows_of(shuffle_into_shards(spark.range(rows, numPartitions=5), shards))
    assert sorted(row_id for row_id, _, _ in sharded) == list(range(rows))
    assert_same_rows([row[1:] for row in sharded], round_robin_positions(rows, shards))


def test_shuffle_order_is_random_and_reproducible_by_seed(spark):
    df = spark.range(20_000, numPartitions=7)
    baseline, same_seed, other_seed = (
        np.array(sorted(rows_of(shuffle_into_shards(df, 4, seed))))
        for seed in (1, 1, 2)
    )
    assert (baseline == same_seed).all()
    series = [*baseline.T, *np.roll(baseline[:, 1:], 1, axis=0).T, *other_seed[:, 1:].T]
    assert np.abs(np.corrcoef(series) - np.eye(len(series))).max() < 0.03


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "long " * 10**6]
    ]
    sharded = shuffle_into_shards(
        with_extra_columns(make_df(spark, rows), "row place segment SHARD"), 4
    )
    assert sharded.columns == [
        "doc_id",
        "text",
        "row",
        "place",
        "segment",
        "tags",
        "odd.name",
        "shard",
        "slot",
    ]
    assert_same_rows(sharded.select("doc_id", "text"), rows)


def test_document_shards_query_returns_expected_rows(spark, tiny_dir):
    docs = read_table_rows(tiny_dir, "documents", "doc_id text")
    sharded = queries.document_shards(spark, tiny_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in sharded], expected)
    assert_same_rows(
        [(row.shard, row.slot) for row in sharded], round_robin_positions(len(docs), 24)
    )
