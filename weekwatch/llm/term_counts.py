"""Exact per-source counts of each language's frequent terms, computed in two passes using minimal perfect hashing.

The first pass finds the terms that meet a minimum document frequency in their language. These are hash-partitioned
into shards, and tasks build a perfect hash for each. The second pass looks up every term in the broadcast shards and
increments one dense array of slots per source, so it shuffles packed counts instead of terms.

The broadcast size is capped, with priority given to terms with the highest document frequency. Rarer terms that do
not fit stay in a table, which the second pass joins with its lookup misses. The counts are the same either way.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import (
    map_chunks,
    map_groups,
    map_chunks_with_state,
    unpack_records,
)
from weekwatch.llm.frames import stored
from weekwatch.llm.perfect_hash import PerfectHash, hash_keys
from weekwatch.operators.joins import skew_safe_join

SHARD_BYTES = 256 << 10
BROADCAST_BYTES = 64 << 20
# A task flushes its counts when its dense arrays reach this many slots.
HELD_SLOTS = 8 << 20
# Approximate number of partial counts merged at once per source and shard.
FAN_IN = 128

# Overhead in bytes per term (its offset and hash bits) and fixed overhead per shard.
_TERM_OVERHEAD, _SHARD_OVERHEAD = 6, 1024
# Terms consist of ASCII letters and any non-ASCII bytes.
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])

_SHARD_SCHEMA = "lang string, shard bigint, size bigint, terms array<binary>, bits binary, levels array<bigint>"
_COUNT_SCHEMA = "lang string, source string, shard bigint, total bigint, slots binary, counts binary"
_RECOUNT_SCHEMA = f"{_COUNT_SCHEMA}, term binary"
_PACKED_DTYPES = {"slots": "<i4", "counts": "<i8"}

Shards = Mapping[int, PerfectHash]


class TermCounts(NamedTuple):
    """Vocabulary shards and their packed term counts.

    ``shards`` lists each language's ``terms`` in slot order, with the number of terms in ``size``.

    ``counts`` has one row per source and shard with at least one occurrence, holding the packed counts (see
    ``dense_counts``) and their ``total``. Rows with a null source hold the counts for the whole language.
    """

    shards: DataFrame
    counts: DataFrame


def dense_counts(rows: pa.Table, size: int | None = None) -> np.ndarray:
    """Sum rows of ``TermCounts.counts`` for a single shard into a dense array indexed by slot."""
    records = unpack_records(rows, _PACKED_DTYPES)
    dense = np.zeros(records["slots"].max() + 1 if size is None else size, np.int64)
    np.add.at(dense, records["slots"], records["counts"])
    return dense


def _packed(dense: np.ndarray) -> dict:
    slots = np.flatnonzero(dense).astype(_PACKED_DTYPES["slots"])
    return {
        "total": int(dense.sum()),
        "slots": slots.tobytes(),
        "counts": dense[slots].tobytes(),
    }


def _iter_runs(values: pa.ChunkedArray) -> Iterator[tuple[str, int, int]]:
    """Yield ``(value, start, end)`` for each run in a sorted column, with ``end`` exclusive."""
    codes, distinct = arrays.factorize(values.combine_chunks())
    bounds = pairwise(arrays.lengths_to_offsets(np.bincount(codes)).tolist())
    return (
        (value, *row_range)
        for value, row_range in zip(distinct.to_pylist(), bounds, strict=True)
    )


def _tokenize_by_language(
    docs: pa.Table,
) -> Iterator[tuple[str, pa.Table, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each language, its documents sorted by source, distinct terms, per-token term ids and document offsets."""
    docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])
    for lang, start, end in _iter_runs(docs["lang"]):
        data, offsets = arrays.flatten_to_bytes(pc.ascii_lower(docs["text"][start:end]))
        words, word_counts = arrays.extract_words(data, offsets, _IS_TERM_BYTE[data])
        term_ids, terms = arrays.factorize(words)
        yield lang, docs[start:end], terms, term_ids, arrays.lengths_to_offsets(
            word_counts
        )


def _count_documents(docs: pa.Table) -> pa.Table:
    tables = []
    for lang, lang_docs, terms, term_ids, offsets in _tokenize_by_language(docs):
        doc_term_pairs = np.sort(
            (np.repeat(np.arange(len(lang_docs)), np.diff(offsets)) << 32) | term_ids
        )
        doc_freqs = np.bincount(
            doc_term_pairs[arrays.run_start_mask(doc_term_pairs)] & 0xFFFFFFFF
        )
        tables.append(
            pa.table(
                {
                    "lang": pa.repeat(lang, len(terms)),
                    "term": terms,
                    "documents": doc_freqs,
                }
            )
        )
    return pa.concat_tables(tables)


def _frequent_terms(docs: DataFrame, min_doc_freq: int) -> DataFrame:
    """Return the frequent terms with their size (``bytes``) and log-scale document frequency tier (``standing``)."""
    counts = map_chunks(
        docs, _count_documents, "lang string, term binary, documents bigint"
    )
    totals = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    frequent_terms = totals.filter(F.col("documents") >= min_doc_freq).selectExpr(
        "lang",
        "term",
        f"length(term) + {_TERM_OVERHEAD}L AS bytes",
        "floor(8 * log2(documents)) AS standing",
    )
    return stored(frequent_terms, "frequent-terms")


def _min_broadcast_tier(terms: DataFrame) -> int:
    """Return the lowest tier such that all terms at or above it fit in ``BROADCAST_BYTES``.

    There are at most 512 tiers, so the collect is small.
    """
    required_bytes = F.expr(
        f"sum(bytes) + count(DISTINCT lang) * ({_SHARD_OVERHEAD} + max(octet_length(lang)))"
    )
    remaining_bytes = BROADCAST_BYTES
    for tier, tier_bytes in sorted(
        terms.groupBy("standing").agg(required_bytes).collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - tier_bytes) < 0:
            return tier + 1
    return 0


def _build_shard(key: dict, rows: pa.Table) -> pa.Table:
    terms = rows["term"].combine_chunks()
    table = PerfectHash.build(terms, hash_keys(terms))
    shard = pa.Table.from_pylist(
        [
            key
            | {"size": len(terms), "bits": table.bits.tobytes(), "levels": table.levels}
        ]
    )
    return shard.append_column(
        "terms", arrays.list_array(table.keys, np.array([0, len(terms)]))
    )


def _build_shards(terms: DataFrame) -> DataFrame:
    """Hash-partition each language's terms into shards and build a perfect hash for each.

    Broadcast shards are numbered from 0 by hash modulo ``shards``. Non-broadcast shards are numbered from -1 down.
    """
    terms = terms.withColumn(
        "broadcast", F.col("standing") >= _min_broadcast_tier(terms)
    )
    shard_counts = terms.groupBy("lang", "broadcast").agg(
        F.ceil(F.sum("bytes") / SHARD_BYTES).alias("shards")
    )
    shard_id = F.pmod(F.xxhash64("term"), "shards")
    sharded = skew_safe_join(
        terms, stored(shard_counts, "shard-counts"), ["lang", "broadcast"]
    )
    sharded = sharded.select(
        "lang",
        "shards",
        F.when(F.col("broadcast"), shard_id).otherwise(-1 - shard_id).alias("shard"),
        "term",
    )
    return stored(
        map_groups(
            sharded,
            ["lang", "shard", "shards"],
            _build_shard,
            f"{_SHARD_SCHEMA}, shards bigint",
        ),
        "shards",
    )


class _Vocabulary:
    """The broadcast shards of one language, concatenated into a single slot range."""

    def __init__(self, modulus: int, shards: Shards):
        self._modulus, self._shards = modulus, shards
        self._firsts = arrays.lengths_to_offsets(
            [len(shard.keys) for shard in shards.values()]
        )
        self.size = int(self._firsts[-1])

    def slots(self, terms: pa.Array) -> np.ndarray:
        """Return the slot of each term, or ``size`` for out-of-vocabulary terms."""
        hashes = hash_keys(terms)
        slots = np.full(len(terms), self.size)
        order = np.argsort(hashes % self._modulus)
        bounds = arrays.lengths_to_offsets(
            np.bincount(hashes % self._modulus, minlength=self._modulus)
        )
        for offset, (shard_id, shard) in zip(
            self._firsts, self._shards.items(), strict=False
        ):
            term_ids = order[bounds[shard_id] : bounds[shard_id + 1]]
            shard_slots = shard.slots(terms.take(term_ids), hashes[term_ids])
            slots[term_ids[shard_slots >= 0]] = offset + shard_slots[shard_slots >= 0]
        return slots

    def by_shard(self, dense: np.ndarray) -> Iterator[dict]:
        for shard_id, counts in zip(
            self._shards, np.split(dense, self._firsts[1:]), strict=False
        ):
            if counts.any():
                yield {"shard": shard_id} | _packed(counts)


def _collect_vocabularies(shards: DataFrame) -> dict[str, tuple[int, dict[int, tuple]]]:
    """Collect each language's modulus and broadcast shards to the driver.

    Shards are returned as plain arrays because broadcasting a custom class would require executors to import it.
    """
    rows = shards.filter("shard >= 0").toArrow().sort_by("lang")

    def unpack_shard(row: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        terms, bits, levels = (rows[name][row] for name in ("terms", "bits", "levels"))
        # Copy the keys, since serializing a slice would include its entire underlying buffer.
        keys = pa.concat_arrays([terms.values])
        return keys, np.frombuffer(bits.as_py(), "<u8"), np.array(levels.as_py())

    shard_ids = rows["shard"].to_pylist()
    moduli = rows["shards"].to_pylist()
    return {
        lang: (
            moduli[start],
            {shard_ids[row]: unpack_shard(row) for row in range(start, end)},
        )
        for lang, start, end in _iter_runs(rows["lang"])
    }


def _recount(
    chunks: Iterable[pa.Table], vocabularies: Broadcast, has_rest: bool, most_held: int
) -> Iterator[pa.Table]:
    """Yield packed counts per source and shard, flushing once ``most_held`` slots are buffered.

    If some terms were not broadcast (``has_rest``), also yield the ``total`` of each ``term`` that has no slot.
    """
    buffered_counts: dict[tuple[str, str], np.ndarray] = {}
    buffered_slots = 0

    @cache
    def get_vocabulary(lang: str) -> _Vocabulary:
        modulus, shards = vocabularies.value[lang]
        return _Vocabulary(
            modulus,
            {shard_id: PerfectHash(*parts) for shard_id, parts in shards.items()},
        )

    def flush() -> Iterator[pa.Table]:
        while buffered_counts:
            (lang, source), dense = buffered_counts.popitem()
            shards = get_vocabulary(lang).by_shard(dense)
            yield pa.Table.from_pylist(
                [{"lang": lang, "source": source} | shard for shard in shards]
            )

    for lang, docs, terms, term_ids, offsets in (
        tokenized for chunk in chunks for tokenized in _tokenize_by_language(chunk)
    ):
        vocabulary = (
            get_vocabulary(lang) if lang in vocabularies.value else _Vocabulary(1, {})
        )
        slots = vocabulary.slots(terms)
        for source, start, end in _iter_runs(docs["source"]):
            source_term_ids = term_ids[offsets[start] : offsets[end]]
            if has_rest:
                unmatched_ids, totals = np.unique(
                    source_term_ids[slots[source_term_ids] == vocabulary.size],
                    return_counts=True,
                )
                key_columns = {
                    "lang": pa.repeat(lang, len(unmatched_ids)),
                    "source": pa.repeat(source, len(unmatched_ids)),
                }
                yield pa.table(
                    key_columns | {"term": terms.take(unmatched_ids), "total": totals}
                )
            if not vocabulary.size:
                continue
            if (lang, source) not in buffered_counts:
                if buffered_slots >= most_held:
                    yield from flush()
                    buffered_slots = 0
                buffered_counts[lang, source] = np.zeros(vocabulary.size + 1, np.int64)
                buffered_slots += vocabulary.size + _SHARD_OVERHEAD // 8
            np.add.at(buffered_counts[lang, source], slots[source_term_ids], 1)
    yield from flush()


def _pack_joined(key: dict, rows: pa.Table) -> pa.Table:
    dense = np.zeros(pc.max(rows["slot"]).as_py() + 1, np.int64)
    dense[rows["slot"].to_numpy()] = rows["total"].to_numpy()
    return pa.Table.from_pylist([key | _packed(dense)])


def _count_non_broadcast_terms(recounts: DataFrame, shards: DataFrame) -> DataFrame:
    slots = shards.filter("shard < 0").select(
        "lang", "shard", F.posexplode("terms").alias("slot", "term")
    )
    totals = (
        recounts.filter("term IS NOT NULL")
        .groupBy("lang", "source", "term")
        .agg(F.sum("total").alias("total"))
    )
    joined = totals.join(slots.hint("merge"), ["lang", "term"]).drop("term")
    return map_groups(joined, ["lang", "source", "shard"], _pack_joined, _COUNT_SCHEMA)


def _sum_counts(key: dict, rows: pa.Table) -> pa.Table:
    return pa.Table.from_pylist([key | _packed(dense_counts(rows))])


def _aggregate_counts(partial_counts: DataFrame, label: str) -> DataFrame:
    """Aggregate to one row per source and shard, and materialize the result.

    Large groups use tree aggregation, salted by a hash of ``row``.
    """
    keys, num_salts = ["lang", "source", "shard"], 1
    max_group_size = (
        partial_counts.groupBy(keys).count().agg(F.max("count")).first()[0] or 0
    )
    while num_salts * FAN_IN < max_group_size:
        num_salts *= FAN_IN
    counts = partial_counts.withColumn("lane", F.xxhash64("row"))
    while num_salts:
        salted = counts.select(
            *keys, *_PACKED_DTYPES, F.pmod("lane", F.lit(num_salts)).alias("lane")
        )
        counts = map_groups(
            salted, [*keys, "lane"], _sum_counts, f"{_COUNT_SCHEMA}, lane bigint"
        )
        num_salts = num_salts // FAN_IN
    return stored(counts.drop("lane"), label, number_col="row")


def count_terms(docs: DataFrame, min_doc_freq: int) -> TermCounts:
    """Count the terms that appear in at least ``min_doc_freq`` documents of their language.

    ``docs`` must have non-null ``lang``, ``source`` and ``text`` columns.
    """
    shards = _build_shards(_frequent_terms(docs, min_doc_freq))
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        _collect_vocabularies(shards)
    )
    has_rest = not shards.filter("shard < 0").isEmpty()
    recount = partial(
        _recount, vocabularies=vocabularies, has_rest=has_rest, most_held=HELD_SLOTS
    )
    recounts = stored(
        map_chunks_with_state(docs, recount, _RECOUNT_SCHEMA),
        "recounts",
        number_col="row",
    )
    vocabularies.unpersist()

    source_counts = _aggregate_counts(recounts.filter("term IS NULL"), "source-counts")
    if has_rest:
        source_counts = source_counts.union(
            stored(
                _count_non_broadcast_terms(recounts, shards),
                "rest-counts",
                number_col="row",
            )
        )
    lang_counts = _aggregate_counts(
        source_counts.withColumn("source", F.lit(None).cast("string")),
        "language-counts",
    )
    return TermCounts(
        shards.select("lang", "shard", "size", "terms"),
        source_counts.union(lang_counts).drop("row"),
    )
