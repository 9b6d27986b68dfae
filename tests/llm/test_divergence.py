"""The divergence audit, against counting every term in plain Python. All texts are made up."""

import pickle
import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_table_rows,
    with_extra_columns,
    words,
)
from weekwatch.llm.divergence import DivergenceSettings, billionths, source_divergence
from weekwatch.llm.perfect_hash import PerfectHash, hash_keys
from weekwatch.llm.queries import divergent_sources

SCHEMA = "lang string, source string, text string"


def reference_divergence(docs: list[tuple], audit: DivergenceSettings) -> list[tuple]:
    texts, rows = defaultdict(list), []
    for lang, source, text in docs:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        texts[lang or ""].append((source or "", terms))
    for lang, own in texts.items():
        holders = Counter(term for _, terms in own for term in set(terms))
        kept = [
            term
            for term, documents in holders.items()
            if documents >= audit.least_documents
        ]
        counts, shares = defaultdict(Counter), {}
        for source, terms in own:
            counts[source].update(terms)
            counts[None].update(terms)
        for source, counted in counts.items():
            mass = sum(counted[term] + audit.smoothing for term in kept)
            shares[source] = {
                term: 1 + 10**9 * (counted[term] + audit.smoothing) // mass
                for term in kept
            }
        usual = shares.pop(None)
        for source, ours in shares.items():
            others = (other for other in shares if other != source)
            pairs = [
                (-sum(abs(ours[t] - shares[other][t]) for t in kept), other.encode())
                for other in others
            ]
            terms = [
                (usual[t] - ours[t], t)
                for t in kept
                if counts[source][t] and ours[t] > usual[t]
            ]
            for part, found in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[: audit.top_terms]),
            ):
                rows += [
                    (lang, source, part, item.decode(), -value, n)
                    for n, (value, item) in enumerate(found, 1)
                ]
    return rows


def make_edge_case_corpus() -> list[tuple]:
    draw = random.Random(0)
    terms = [*words(draw, 150), "Éa", "éa", "日本", "🙂", "\uffff", "CAPS", "caps"]
    sources = [None, "", "hot", "hot", "hot", "é", "z", "🙂", "\uffff", "b"]
    texts = [draw.choice(" _1\n").join(draw.choices(terms, k=20)) for _ in range(200)]
    docs = [
        (draw.choice([None, "", "en", "en"]), draw.choice(sources), text)
        for text in texts
    ]
    docs += (
        [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3]
        + docs[:20]
        + [("en", "long", "caps word " * 100_000)]
    )
    return [
        *docs,
        ("en", "silent", None),
        ("rare", "a", "one"),
        ("rare", "b", "two"),
        ("alone", "a", "x"),
    ]


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_a_perfect_hash_numbers_its_keys_and_no_others(size):
    keys, strangers = (
        pa.array([f"{mark}{n}".encode() for n in range(size)], pa.binary())
        for mark in "ks"
    )
    table = PerfectHash.build(keys, hash_keys(keys))
    slots = table.slots(keys, hash_keys(keys))
    assert sorted(slots) == list(range(size)) and table.keys.take(slots) == keys
    assert (table.slots(strangers, hash_keys(strangers)) == -1).all()
    assert 64 * len(table.bits) <= 4 * size + 64


def test_keys_with_equal_hashes_are_told_apart():
    keys = pa.array([b"b", b"a", b"c", b"no key"])
    hashes = np.array([7, 7, 8, 7])
    table = PerfectHash.build(keys[:3], hashes[:3])
    assert table.slots(keys, hashes).tolist() == [2, 1, 0, -1]


def test_shares_are_exact_for_huge_counts():
    counts = [0, 1, 10**15 // 3, 10**15 - 1, 10**15]
    mass = 10**15
    assert billionths(np.array(counts), mass).tolist() == [
        1 + 10**9 * count // mass for count in counts
    ]


def test_the_documents(spark, small_dir):
    expected = reference_divergence(
        read_table_rows(small_dir, "documents", "lang source text"),
        DivergenceSettings(),
    )
    assert_same_rows(divergent_sources(spark, small_dir), expected)


def test_odd_rows_and_clashing_columns(spark):
    docs = with_extra_columns(
        make_df(spark, make_edge_case_corpus(), SCHEMA), "term shard value"
    )
    audit = DivergenceSettings(3, top_terms=7)
    assert_same_rows(
        source_divergence(docs, audit),
        reference_divergence(make_edge_case_corpus(), audit),
    )


def test_a_vocabulary_beyond_every_size_limit_gives_the_same_rows(spark, monkeypatch):
    limits = {
        "SHARD_BYTES": 300,
        "BROADCAST_BYTES": 9_000,
        "HELD_SLOTS": 300,
        "FAN_IN": 3,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"weekwatch.llm.term_counts.{name}", value)
    monkeypatch.setattr("weekwatch.llm.divergence.TILE_SOURCES", 3)
    audit = DivergenceSettings(3, top_terms=7)
    assert_same_rows(
        source_divergence(make_df(spark, make_edge_case_corpus(), SCHEMA), audit),
        reference_divergence(make_edge_case_corpus(), audit),
    )


def test_executors_need_no_copy_of_the_library_to_load_the_vocabulary(spark):
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast:
        source_divergence(
            make_df(spark, [("en", "web", "frequent")] * 3, SCHEMA),
            DivergenceSettings(3),
        )
    sent = pickle.dumps([call.args for call in broadcast.call_args_list])
    assert b"frequent" in sent and b"weekwatch" not in sent


@pytest.mark.parametrize("docs", [[], [(None, "a", None), (None, "b", "few words")]])
def test_tables_without_kept_terms(spark, docs):
    assert_same_rows(
        source_divergence(make_df(spark, docs, SCHEMA)),
        reference_divergence(docs, DivergenceSettings()),
    )
