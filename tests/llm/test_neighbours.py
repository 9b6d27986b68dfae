"""Tests for nearest-neighbour search with binary quantization, checked against brute-force search."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import make_df, read_table_rows, with_extra_columns
from weekwatch.llm import queries
from weekwatch.llm.batches import map_buckets
from weekwatch.llm.neighbours import build_index, nearest_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    ids = [row[0] for row in rows]
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id, query in query_rows:
        scored = zip((vectors * query).sum(axis=1).tolist(), ids, strict=True)
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scored if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    retrieved, relevant = (
        {(query_id, vec_id, round(score, 9)) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


def test_embedding_neighbours_query_has_high_recall(spark, large_dir):
    rows = read_table_rows(large_dir, "embeddings", "vec_id embedding")
    expected = reference_neighbours(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert (
        recall(rows_of(queries.embedding_neighbours(spark, large_dir)), expected) > 0.99
    )


def test_error_bound_controls_recall_for_uncentred_vectors_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("weekwatch.llm.neighbours.BLOCK_BYTES", 8 * 100 * 1500)
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (
                rng.normal(size=(3000, 100)) * rng.uniform(0.8, 1.2, (3000, 1)) + 0.3
            ).tolist()
        )
    )
    index = build_index(make_df(spark, rows, VECTOR_SCHEMA), least_bits=64)
    query_df = make_df(spark, rows[:60], VECTOR_SCHEMA)
    with_bound, without_bound = (
        rows_of(nearest_neighbours(index, query_df, 5, confidence=confidence))
        for confidence in (3.0, 0.0)
    )
    expected = reference_neighbours(rows, rows[:60], 5)
    assert recall(with_bound, expected) > 0.97 > recall(without_bound, expected) > 0.5


def test_later_blocks_prune_candidates_below_current_top_k(spark, monkeypatch):
    candidate_dfs = []

    def map_buckets_spy(*args):
        candidate_dfs.append(map_buckets(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr("weekwatch.llm.neighbours.map_buckets", map_buckets_spy)
    monkeypatch.setattr("weekwatch.llm.neighbours.BLOCK_BYTES", 8 * 16 * 100)
    rows = list(enumerate(np.random.default_rng(1).normal(size=(4000, 16)).tolist()))
    result = nearest_neighbours(
        build_index(make_df(spark, rows, VECTOR_SCHEMA)),
        make_df(spark, rows[:40], VECTOR_SCHEMA),
        5,
    )
    assert recall(rows_of(result), reference_neighbours(rows, rows[:40], 5)) > 0.99
    unpruned_count = 40 * 40 * 5
    assert sum(df.count() for df in candidate_dfs) < unpruned_count / 3


@pytest.mark.parametrize("size", [2.0**-200, 2.0**200])
def test_breaks_ties_across_passes_for_vectors_outside_float32_range(
    spark, monkeypatch, size
):
    monkeypatch.setattr("weekwatch.llm.neighbours.BLOCK_BYTES", 8 * 9 * 2)
    rows = [
        (vec_id, [size * (1 + vec_id % 3), size * (vec_id % 2 - 0.5)])
        for vec_id in range(32)
    ]
    result = nearest_neighbours(
        build_index(make_df(spark, rows, VECTOR_SCHEMA)),
        make_df(spark, rows[:6], VECTOR_SCHEMA),
        3,
    )
    assert sorted(rows_of(result)) == reference_neighbours(rows, rows[:6], 3)


def test_breaks_ties_by_lowest_id(spark):
    rows = [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    result = nearest_neighbours(
        build_index(make_df(spark, rows, VECTOR_SCHEMA)),
        make_df(spark, rows[1::100], VECTOR_SCHEMA),
        3,
    )
    assert_same_rows(result, reference_neighbours(rows, rows[1::100], 3))


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [9.0, 9.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
    ]
    vectors = with_extra_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "id vector code score"
    )
    result = nearest_neighbours(build_index(vectors), vectors, 20)
    assert_same_rows(result, [(1, 1, 2, 3.0), (2, 1, 1, 3.0), (2, 2, 1, 3.0)])
    assert (
        nearest_neighbours(build_index(vectors.limit(0)), vectors, 20).collect() == []
    )
