"""Tests for suffix sorting and repeated-passage removal, checked against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from weekwatch.llm import queries, suffix_sort
from weekwatch.llm.batches import map_buckets
from weekwatch.llm.frames import stored
from weekwatch.llm.repeats import remove_span_bytes, find_repeats, remove_span_text


def reference_repeats(docs: list[tuple], length: int) -> list[tuple]:
    """Return the ID, text, repeated spans and remaining bytes of each document."""

    def byte_ngrams(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram |= dict.fromkeys(byte_ngrams(text), doc_id)
    results = []
    for doc_id, text in docs:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start, ngram in enumerate(byte_ngrams(text)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                mask[start : start + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                doc_id,
                text,
                spans,
                bytes(
                    byte
                    for byte, removed in zip(data, mask, strict=True)
                    if not removed
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, docs: list[tuple], length: int = 50) -> None:
    result = find_repeats(make_df(spark, docs), length)
    assert_same_rows(
        result.withColumn("kept", remove_span_bytes(result.text, result.spans)),
        reference_repeats(docs, length),
    )


def make_overlapping_documents(seed: int, count: int) -> list[tuple]:
    """Build documents from substrings of a few source texts, some periodic, to produce matches of varying length."""
    rng = random.Random(seed)
    sources = [
        random_text(seed, 150),
        random_text(seed + 1, 100, "aéß日🙂"),
        "ab" * 400,
        "\0" * 700,
        random_text(seed + 2, 200, "ab"),
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([10, 30, 49, 50, 51, 90, 400])]

    return [
        (
            rng.randint(-50, 500),
            "".join(sample_substring() for _ in range(rng.randint(0, 6))),
        )
        for _ in range(count)
    ]


def test_difference_cover_generates_all_residues():
    period = suffix_sort.PERIOD
    cover = suffix_sort.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff\0a", b"abaab"]),
            st.integers(1, 90),
        ),
        min_size=1,
    )
)
def test_concatenated_buckets_form_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "BUCKET_SUFFIXES", 32)
        buckets = list(
            suffix_sort.sort_suffixes(
                np.frombuffer(text, np.uint8), np.arange(len(text))
            )
        )
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_bucket_sizes_stay_near_target():
    text = np.frombuffer(random_text(0, 80_000).encode(), np.uint8)
    sizes = [
        len(bucket) for bucket in suffix_sort.sort_suffixes(text, np.arange(len(text)))
    ]
    assert sum(sizes) == len(text) and max(sizes) < 2 * suffix_sort.BUCKET_SUFFIXES


@pytest.mark.parametrize("length", [16, 50, 77])
def test_finds_repeats_in_overlapping_documents(spark, length):
    assert_matches_brute_force(spark, make_overlapping_documents(length, 300), length)


def test_handles_edge_cases(spark):
    passage = random_text(1, 30)
    long_text = random_text(2, 60_000)
    docs = [(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)]
    docs += [
        (None, passage),
        (40, passage + passage),
        (40, passage + passage),
        (40, f"x {passage}"),
        (41, passage),
    ]
    docs += [
        (41, passage),
        (None, None),
        (-(2**63), long_text),
        (2**63 - 1, f"{long_text[70_000:]}!{long_text[:49]}"),
    ]
    assert_matches_brute_force(spark, docs)


def test_matches_do_not_cross_document_boundaries(spark):
    passage = random_text(3, 20)[:80]
    halves = [
        (1, random_text(4, 20) + passage[:40]),
        (2, passage[40:] + random_text(5, 20)),
    ]
    assert_matches_brute_force(spark, [*halves, (3, passage)])


def test_oversized_block_is_repartitioned(spark, monkeypatch):
    monkeypatch.setattr("weekwatch.llm.repeats.BLOCK_BYTES", 8_000)
    monkeypatch.setattr("weekwatch.llm.repeats.BUCKET_ANCHORS", 500)
    common = "this line is under the fifty bytes needed"
    docs = [
        (doc_id, random_text(doc_id, 9, "ab") + common + random_text(-doc_id, 9, "ab"))
        for doc_id in range(900)
    ]
    assert_matches_brute_force(spark, docs + make_overlapping_documents(9, 100))


def test_block_sizes_stay_bounded_for_periodic_texts(spark, monkeypatch):
    def map_buckets_spy(df, func, schema):
        if "text" in df.columns:
            block_sizes.extend(
                size
                for _, size in df.groupBy("bucket")
                .agg(F.sum(F.length("text")))
                .collect()
            )
        return map_buckets(df, func, schema)

    block_sizes = []
    monkeypatch.setattr("weekwatch.llm.repeats.map_buckets", map_buckets_spy)
    monkeypatch.setattr("weekwatch.llm.repeats.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("weekwatch.llm.repeats.SLICE_SUFFIXES", 20_000)
    periodic_docs = [
        (i, random_text(i, 20) + "a" * (50_000 + i) + "xyz" * 20_000) for i in range(8)
    ]
    assert_matches_brute_force(
        spark,
        [(3, "a" * 1_000_000), *periodic_docs, *make_overlapping_documents(1, 50)],
    )
    assert max(block_sizes) <= 3 * 20_000


@pytest.fixture
def working_tables(monkeypatch) -> dict:
    """Capture the intermediate tables materialized by `find_repeats`, keyed by label."""
    tables = {}

    def stored_spy(df, label, *args, **kwargs):
        tables[label] = stored(df, label, *args, **kwargs)
        return tables[label]

    monkeypatch.setattr("weekwatch.llm.repeats.stored", stored_spy)
    return tables


def test_materialized_excerpts_fit_in_full_parquet_reader_batches(
    spark, working_tables
):
    assert_matches_brute_force(
        spark, [(doc_id, random_text(doc_id % 30, 1500)) for doc_id in range(60)]
    )
    row_sizes = [
        sum(len(value) for value in row[2:] if value)
        for row in working_tables["excerpts"].collect()
    ]
    assert sum(row_sizes) > 1 << 20
    assert (
        max(row_sizes)
        * int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
        < 34 << 20
    )


def test_materialized_slices_use_small_row_groups(spark, monkeypatch, working_tables):
    monkeypatch.setattr("weekwatch.llm.repeats.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("weekwatch.llm.repeats.SLICE_SUFFIXES", 5_000)
    assert_matches_brute_force(spark, [(1, "a" * 200_000), (2, "a" * 100)])
    footers = [pq.read_metadata(path) for path in working_tables["slices"].inputFiles()]
    row_group_sizes = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) >= 40 and max(row_group_sizes) <= 4
    assert spark.conf.get("parquet.block.row.count.limit", None) is None


def test_span_removal_preserves_partially_covered_multibyte_characters(spark):
    passage = random_text(6, 20)
    result = find_repeats(
        make_df(
            spark, [(1, f"é{passage}é"), (2, f"<©{passage}è>"), (3, None), (4, passage)]
        )
    )
    cleaned = result.select("doc_id", remove_span_text(result.text, result.spans))
    assert dict(rows_of(cleaned)) == {1: f"é{passage}é", 2: "<©è>", 3: None, 4: ""}


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_extra_columns(
        make_df(spark, [(1, "b" * 60), (2, "b" * 60)]), "key row runs bucket spans"
    )
    result = find_repeats(docs)
    assert result.columns == [
        *(name for name in docs.columns if name != "spans"),
        "spans",
    ]
    assert_same_rows(
        result.select("doc_id", "key", F.size("spans")),
        [(1, "own key", 0), (2, "own key", 1)],
    )
    assert find_repeats(docs.limit(0)).count() == 0


def test_repeated_passages_query_matches_reference(spark, small_dir):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, spans, remaining in reference_repeats(
            read_table_rows(small_dir, "documents", "doc_id text"), 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
