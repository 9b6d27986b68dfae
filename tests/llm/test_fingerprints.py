"""Tests for one-permutation MinHash fingerprints against the exact Jaccard similarity of shingle sets."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text, with_extra_columns
from weekwatch.llm.fingerprints import Fingerprinter, as_hex

PAIR_SCHEMA = "a string, b string"


def estimate_similarities(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple]
) -> np.ndarray:
    similarity = fingerprinter.similarity(
        fingerprinter.fingerprint(F.col("a")), fingerprinter.fingerprint(F.col("b"))
    )
    return np.array(
        rows_of(make_df(spark, pairs, PAIR_SCHEMA).select(similarity))
    ).ravel()


@pytest.mark.parametrize(("shingles", "bits"), [(2, 4), (30, 4), (30, 1), (1500, 2)])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, shingles, bits):
    texts = [random_text(seed, 3 * shingles + 4).split() for seed in range(100)]
    pairs = [
        (" ".join(words[: 2 * shingles + 4]), " ".join(words[shingles:]))
        for words in texts
    ]
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    assert abs(estimates.mean() - 1 / 3) < 0.02 and estimates.std() < 0.08


def test_unrelated_texts_have_low_similarity_even_when_short(spark):
    pairs = [
        (random_text(seed, 1 + seed % 50), random_text(seed + 500, 1 + seed % 50))
        for seed in range(200)
    ]
    estimates = estimate_similarities(spark, Fingerprinter(), pairs)
    assert 0 <= estimates.min() and estimates.max() < 0.1


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    words = random_text(1, 100).split()
    fingerprinter = Fingerprinter(words=1, bins=64)
    hashes = F.transform(F.lit(words), lambda word: F.xxhash64(word))
    hash_values, digits = (
        spark.range(1)
        .select(hashes, as_hex(fingerprinter.fingerprint(F.lit(" ".join(words)))))
        .first()
    )
    min_hashes = {
        (value >> 58) + 32: value for value in sorted(hash_values, reverse=True)
    }
    assert len(digits) == 64 and all(
        int(digits[bin_index], 16) == value % 16
        for bin_index, value in min_hashes.items()
    )


def test_handles_edge_case_rows(spark):
    fingerprinter = Fingerprinter()
    long_text = random_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two",
        "one two\n",
        long_text,
        long_text[:900_000],
    ]
    docs = with_extra_columns(
        make_df(spark, [(None, text) for text in texts]), "one x y"
    )
    fingerprints_df = docs.select("text", as_hex(fingerprinter.fingerprint(docs.text)))
    rows = rows_of(fingerprints_df)
    by_text = dict(rows)
    assert len(set(rows)) == len(by_text) and {
        len(digits) for digits in by_text.values()
    } == {256}
    assert (
        by_text[None] == by_text[""] == by_text[" "]
        and by_text["One  two"] == by_text["one two\n"]
    )
    assert by_text[long_text] != by_text[long_text[:900_000]]
    assert fingerprints_df.limit(0).collect() == []


def spark_hash(*values: bytes) -> int:
    hash_value = 42
    for value in values:
        hash_value = xxhash.xxh64_intdigest(value, hash_value)
    return hash_value - (hash_value >> 63 << 64)


def reference_fingerprint(text: str | None) -> str:
    """Compute the default fingerprint in Python, encoding each 4-bit bin as one hex digit."""

    def int_to_bytes(value: int, size: int = 4) -> bytes:
        return value.to_bytes(size, "little", signed=True)

    words = (text or "").lower().encode().split()
    min_hashes = {}
    digits = []
    for hash_value in sorted(
        spark_hash(*words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ):
        min_hashes.setdefault((hash_value >> 56) + 128, hash_value)
    for bin_index in range(256):
        probes = [
            spark_hash(int_to_bytes(bin_index), int_to_bytes(-attempt)) % 256
            for attempt in range(1, 13)
        ]
        probes += sorted(
            min_hashes,
            key=lambda other_bin: spark_hash(
                int_to_bytes(bin_index), int_to_bytes(other_bin)
            ),
        )
        source_bin = next(probe for probe in probes if probe in min_hashes)
        digits.append(
            min_hashes.get(
                bin_index,
                spark_hash(
                    int_to_bytes(min_hashes[source_bin], 8), int_to_bytes(bin_index)
                ),
            )
            & 15
        )
    return "".join(f"{digit:x}" for digit in digits)


def test_fingerprints_and_similarity_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(1, count) for count in (4, 5, 6, 40, 60, 900, 1_500)),
    ]
    pairs = list(zip(texts, texts[1:], strict=False))
    fingerprinter = Fingerprinter()
    left, right = (fingerprinter.fingerprint(F.col(name)) for name in "ab")
    result_df = make_df(spark, pairs, PAIR_SCHEMA).select(
        "*", as_hex(left), fingerprinter.similarity(left, right)
    )
    for a, b, fingerprint, similarity in rows_of(result_df):
        match_rate = (
            sum(map(str.__eq__, reference_fingerprint(a), reference_fingerprint(b)))
            / 256
        )
        assert (fingerprint, similarity) == (
            reference_fingerprint(a),
            pytest.approx(max(16 * match_rate - 1, 0) / 15),
        )
