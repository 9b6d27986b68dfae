"""Tests for source mixing, checked against a sequential reference scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_extra_columns
from weekwatch.llm import mixing, queries
from weekwatch.llm.mixing import Mixture, capped_mixture, mix_sources

DOC_SOURCE_SCHEMA = "doc_id bigint, source string"


def reference_schedule(weights: dict, blocks: dict) -> list:
    """Return the source assigned to each slot, stopping when the next scheduled source has no blocks left."""
    shares = {source: Fraction(str(weight)) for source, weight in weights.items()}
    shares = {source: share / sum(shares.values()) for source, share in shares.items()}
    scheduled, slots = Counter(), []
    while True:
        assert all(
            abs(scheduled[source] - share * len(slots)) < 1
            for source, share in shares.items()
        )
        released = [
            source
            for source, share in shares.items()
            if scheduled[source] // share <= len(slots)
        ]
        next_source = min(
            released,
            key=lambda source: math.ceil((scheduled[source] + 1) / shares[source]),
        )
        if scheduled[next_source] == blocks[next_source]:
            return slots
        scheduled[next_source] += 1
        slots.append(next_source)


def make_source_rows(sizes: dict) -> list[tuple]:
    return list(enumerate(Counter(sizes).elements()))


@pytest.mark.parametrize(("block_rows", "broadcast_lanes"), [(1, 1000), (7, 0)])
def test_schedule_is_earliest_deadline_first(
    spark, monkeypatch, block_rows, broadcast_lanes
):
    monkeypatch.setattr("weekwatch.llm.mixing.LANE_ROWS", 50)
    monkeypatch.setattr("weekwatch.llm.mixing.BROADCAST_LANES", broadcast_lanes)
    weights = {"a": 0.61, "b": 0.13, "c": 0.13, "d": 0.11, "e": 0.02}
    sizes = {"a": 3000, "b": 300, "c": 500, "d": 400, "e": 90}
    mixed = mix_sources(
        make_df(spark, make_source_rows(sizes), DOC_SOURCE_SCHEMA),
        Mixture(weights),
        block_rows,
    ).collect()
    slots = reference_schedule(
        weights, {source: size // block_rows for source, size in sizes.items()}
    )
    expected = list(enumerate(source for source in slots for _ in range(block_rows)))
    assert (
        sorted((row.position, row.source) for row in mixed if row.selected) == expected
    )
    assert sorted(row[:2] for row in mixed) == make_source_rows(sizes)
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_result_is_independent_of_partitioning_and_bucket_size(spark, monkeypatch):
    docs = make_df(spark, make_source_rows({"a": 200, "b": 100}), DOC_SOURCE_SCHEMA)
    mixture = Mixture({"a": 1, "b": 2})
    expected = rows_of(mix_sources(docs, mixture))
    monkeypatch.setattr("weekwatch.llm.mixing.LANE_ROWS", 9)
    assert_same_rows(mix_sources(docs.repartition(7), mixture), expected)


@pytest.mark.parametrize("broadcast_lanes", [1000, 0])
def test_duplicate_rows_are_ranked_in_bounded_partitions(
    spark, monkeypatch, large_scale_paths, broadcast_lanes
):
    docs = make_df(
        spark,
        make_source_rows({"a": 200, "b": 100}) + [(7, "a")] * 400 + [(None, None)] * 90,
        DOC_SOURCE_SCHEMA,
    )
    mixture = Mixture({"a": 3, "b": 1}, others=1)
    expected = rows_of(mix_sources(docs, mixture))
    group_sizes = []
    original_rank = mixing._ranked_from_start

    def rank_spy(df, keys):
        group_sizes.extend(
            group["count"] for group in df.groupBy(*keys).count().collect()
        )
        return original_rank(df, keys)

    monkeypatch.setattr(mixing, "_ranked_from_start", rank_spy)
    monkeypatch.setattr(mixing, "LANE_ROWS", 10)
    monkeypatch.setattr(mixing, "BROADCAST_LANES", broadcast_lanes)
    assert_same_rows(mix_sources(docs, mixture), expected)
    assert sum(group_sizes) == 790 and max(group_sizes) <= 20


def test_caps_large_source_and_weights_others_by_row_count(spark):
    sizes = {"hot": 2200, "a": 200, "b": 90, None: 4, "c": 6}
    assert dict(
        capped_mixture(
            make_df(spark, make_source_rows(sizes), DOC_SOURCE_SCHEMA), 1.6
        ).collect()
    ) == sizes | {"hot": 800}


@pytest.mark.parametrize(("hot", "rare"), [("hot", None), (None, "")])
def test_sources_under_cap_keep_all_documents(spark, hot, rare):
    sizes = {hot: 12_000, "a": 3001, "b": 2999, "c": 1501, "d": 5, "e": 1, rare: 1}
    docs = make_df(spark, make_source_rows(sizes), DOC_SOURCE_SCHEMA)
    cap = math.ceil(2 * sum(sizes.values()) / len(sizes))
    mixed = mix_sources(docs, capped_mixture(docs)).where("selected").collect()
    # The largest source gets one extra row because it is scheduled first in the next period.
    assert Counter(row.source for row in mixed) == sizes | {hot: cap + 1}
    assert sorted(row.position for row in mixed) == list(range(len(mixed)))


def test_chunked_schedule_with_cohorts_matches_reference(
    spark, monkeypatch, large_scale_paths
):
    monkeypatch.setattr("weekwatch.llm.schedule.STRETCH_SLOTS", 7)
    monkeypatch.setattr("weekwatch.llm.schedule.SLOTS_PER_COHORT", 0)
    monkeypatch.setattr(mixing, "RARE_ONE_IN", 100)
    shares = [97, 701, 13, 211, 97, 29, *[1] * 20, *[2] * 9, 3, *[7] * 4]
    weights = {f"s{i:02}": share for i, share in enumerate(shares)}
    sizes = {source: 2 * weight for source, weight in weights.items()} | {"s06": 300}
    weights_df = make_df(spark, list(weights.items()), "source string, weight bigint")
    mixed = mix_sources(
        make_df(spark, make_source_rows(sizes), DOC_SOURCE_SCHEMA), weights_df
    ).collect()
    slots = reference_schedule(weights, sizes)
    assert sorted((row.position, row.source) for row in mixed if row.selected) == list(
        enumerate(slots)
    )
    assert sorted(row[:2] for row in mixed) == make_source_rows(sizes)
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_weights_with_long_period_are_not_rounded(spark):
    weights = {"a": math.pi, "b": math.e, "c": 1 / 700}
    sizes = {"a": 4000, "b": 3000, "c": 3}
    mixed = mix_sources(
        make_df(spark, make_source_rows(sizes), DOC_SOURCE_SCHEMA), Mixture(weights)
    ).collect()
    slots = reference_schedule(weights, sizes)
    assert sorted((row.position, row.source) for row in mixed if row.selected) == list(
        enumerate(slots)
    )
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    rows = [
        (source, text)
        for source in ("a", None, "unlisted", "off")
        for text in [*EDGE_CASE_TEXTS, "x", "y" * 10**6]
    ]
    docs = with_extra_columns(
        make_df(spark, rows, "source string, text string"), "row stream rank lane slot"
    )
    mixed = mix_sources(docs, Mixture({"a": 1, "off": 0}, others=2)).collect()
    assert_same_rows([row[:2] for row in mixed], rows)
    assert sorted(row.position for row in mixed if row.selected) == list(range(33))
    assert {
        (row.slot, row.selected, row.rank) for row in mixed if row.source == "off"
    } == {(None, False, "own rank")}


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], DOC_SOURCE_SCHEMA)
    assert mix_sources(docs, capped_mixture(docs)).collect() == []


def test_source_mixture_query_runs_without_python_workers(spark, tiny_dir):
    mixed = queries.source_mixture(spark, tiny_dir)
    positions = sorted(row.position for row in mixed.collect() if row.selected)
    assert positions and positions == list(range(len(positions)))
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_caps_hot_source_among_many_small_sources(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS source"
    )
    mixture = capped_mixture(docs)
    counts = Counter(
        row.source == "hot"
        for row in mix_sources(docs, mixture).where("selected").collect()
    )
    assert (
        dict(mixture.where("weight != 1").collect()) == {"hot": 3}
        and counts[False] == 20_000
        and counts[True] == 4
    )
