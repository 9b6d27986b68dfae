"""Exact substring deduplication across documents using suffix arrays (based on Lee et al., 2022).

A single corpus-wide suffix array would shuffle many times the corpus size, so suffixes are first partitioned
into blocks such that matching suffixes always land in the same block:

1. The *anchor* (minimizer) of a suffix is the minimum hash over the half-length substrings of its first
   ``length`` bytes. Matching suffixes share an anchor, as do runs of adjacent suffixes.
2. A run whose anchor occurs in only one document cannot match. This filters out most of the text.
3. Each remaining run is extracted as an *excerpt* and assigned to a block by anchor. A block skewed by a very
   common anchor is split into slices instead. Each slice hash-partitions its distinct ``length``-byte prefixes
   into blocks to look up the earliest document containing each one.
4. Each block's suffix array is built bucket by bucket (``suffix_sort``). Adjacent suffixes with the same
   ``length``-byte prefix form a group, and those bytes are removed from all but the group's earliest document.

Hashes only determine where a suffix is sorted. Matching always compares the actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import (
    STORED_PACKED_ROW_BYTES,
    bucket_count,
    map_buckets,
    map_chunks,
    map_groups,
    pack_records,
    unpack_records,
)
from weekwatch.llm.frames import (
    nest_columns,
    let,
    shuffle_partitions,
    stored,
    unnest_columns,
)
from weekwatch.llm.suffix_sort import sort_suffixes
from weekwatch.operators.joins import skew_safe_join
from weekwatch.session import union_all

BUCKET_ANCHORS = 2_000_000
BLOCK_BYTES = 8 << 20
SLICE_SUFFIXES = 1 << 18
MIN_REPEAT_LENGTH = 16

_CACHED_WINDOWS = 1 << 15
_SLICES_PER_READ = 4
# A run is packed into one long: its start, then 8 bits for its suffix count, then 25 bits of its anchor.
_MAX_RUN_LENGTH = 0xFF
_ROUTE_BITS = 25

_ANCHOR_FIELDS = {
    "key": "i8",
    "start": "i4",
    "suffixes": "u1",
    "anchor": "u4",
    "repeated": "?",
}
_RUN_FIELDS = {"key": "i8", "doc_id": "i8", "start": "i4", "suffixes": "u1"}
_MATCH_FIELDS = {"key": "i8", "doc_id": "i8", "value": "i8"}
_EXCERPT_SCHEMA = "bucket int, bytes bigint, key binary, doc_id binary, start binary, suffixes binary, text binary"
_MATCH_SCHEMA = "bucket int, key binary, doc_id binary, value binary"
_SPAN_SCHEMA = "key bigint, doc_id bigint, spans array<struct<start: int, end: int>>"

Runs = dict[str, np.ndarray]


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes and the new anchor at each position."""
    width = length // 16 * 8
    num_candidates = length - width + 1
    words = arrays.sliding_byte_windows(data, "<u8")
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, _CACHED_WINDOWS):
        word_hashes = arrays.mix64(
            words[chunk_start : chunk_start + _CACHED_WINDOWS + length - 8].copy()
        )
        hashes = word_hashes
        for offset in range(8, width, 8):
            hashes = hashes[:-8] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[offset:]
        window_size = 1
        while window_size < num_candidates:
            step = min(window_size, num_candidates - window_size)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window_size = window_size + step
        changed = np.flatnonzero(arrays.run_start_mask(hashes))
        starts.append(chunk_start + changed)
        anchors.append(hashes[changed])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    changed = arrays.run_start_mask(anchors)
    return starts[changed], arrays.mix64(anchors[changed])


def _build_anchor_runs(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, ...]:
    """Group all suffixes of at least ``length`` bytes into runs; return each run's row, start, suffix count and anchor."""
    data, offsets = arrays.flatten_to_bytes(texts)
    anchor_starts, anchors = _find_anchor_changes(data, length)
    runs_per_anchor = -(-np.diff(anchor_starts, append=len(data)) // _MAX_RUN_LENGTH)
    bounds = np.append(
        np.repeat(anchor_starts, runs_per_anchor)
        + _MAX_RUN_LENGTH * arrays.concat_ranges(0, runs_per_anchor),
        len(data),
    )

    text_starts = offsets[:-1]
    suffix_stops = offsets[1:] - length + 1
    first_run = np.searchsorted(bounds, text_starts, "right") - 1
    run_counts = np.where(
        suffix_stops > text_starts, np.searchsorted(bounds, suffix_stops) - first_run, 0
    )
    rows = np.repeat(np.arange(len(texts)), run_counts)
    run_ids = arrays.concat_ranges(first_run, run_counts)
    starts = np.maximum(bounds[run_ids], text_starts[rows])
    ends = np.minimum(bounds[run_ids + 1], suffix_stops[rows])
    return (
        rows,
        starts - text_starts[rows],
        ends - starts,
        np.repeat(anchors, runs_per_anchor)[run_ids],
    )


def _flag_anchor_occurrences(
    anchors: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag whether each run is in the batch's first document with its anchor, and whether multiple documents share it."""
    anchor_ids, _ = arrays.factorize(anchors)
    in_first_doc = (
        keys
        == keys[arrays.run_start_mask(np.maximum.accumulate(anchor_ids))][anchor_ids]
    )
    return in_first_doc, (np.bincount(anchor_ids, ~in_first_doc) > 0)[anchor_ids]


def _partition_by_anchor(texts: pa.Table, length: int, buckets: int) -> pa.Table:
    """Route one document's runs per anchor to the anchor's bucket. The rest are known repeats and can use any bucket."""
    texts = texts.take(np.unique(texts["key"], return_index=True)[1])
    rows, starts, suffix_counts, anchors = _build_anchor_runs(texts["text"], length)
    keys = texts["key"].to_numpy()[rows]
    in_first_doc, is_repeated = _flag_anchor_occurrences(anchors, keys)
    partition_hashes = (
        np.where(in_first_doc, anchors, arrays.mix64((keys + rows).view(np.uint64)))
        >> 32
    )
    values = (keys, starts, suffix_counts, anchors, is_repeated)
    fields = {
        name: value.astype(dtype)
        for (name, dtype), value in zip(_ANCHOR_FIELDS.items(), values, strict=True)
    }
    return pack_records(partition_hashes % buckets, fields)


def _partition_by_document(records: dict[str, np.ndarray], buckets: int) -> pa.Table:
    """Deduplicate records and pack them by document ``key``, so results for duplicate rows are shuffled only once."""
    distinct = (
        pa.table(records).group_by(list(records), use_threads=False).aggregate([])
    )
    return pack_records(
        distinct["key"].to_numpy() % buckets,
        {name: distinct[name].to_numpy() for name in records},
    )


def _find_repeated_runs(bucket: pa.Table, buckets: int) -> pa.Table:
    runs = unpack_records(bucket, _ANCHOR_FIELDS)
    runs = _select_runs(
        runs,
        runs["repeated"] | _flag_anchor_occurrences(runs["anchor"], runs["key"])[1],
    )
    start_and_count = (runs["start"].astype(np.int64) << 8) | runs["suffixes"]
    packed = (start_and_count << _ROUTE_BITS) | (runs["anchor"] % (1 << _ROUTE_BITS))
    return _partition_by_document({"key": runs["key"], "value": packed}, buckets)


def _group_runs_by_document(bucket: pa.Table) -> pa.Table:
    runs = unpack_records(bucket, {"key": "i8", "value": "i8"})
    runs = _select_runs(runs, np.argsort(runs["key"]))
    group_starts = np.flatnonzero(arrays.run_start_mask(runs["key"]))
    run_lists = arrays.list_array(
        runs["value"], np.append(group_starts, len(runs["key"]))
    )
    return pa.table({"key": runs["key"][group_starts], "runs": run_lists})


def _select_runs(runs: Runs, indexer: np.ndarray) -> Runs:
    return {name: values[indexer] for name, values in runs.items()}


def _excerpt_lengths(runs: Runs, length: int) -> np.ndarray:
    return runs["suffixes"].astype(np.int64) + length - 1


def _deduplicate_excerpts(
    runs: Runs, excerpts: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each run's excerpt id, the distinct excerpts, and the earliest document id for each excerpt."""
    excerpt_ids, distinct = arrays.factorize(excerpts)
    earliest_doc_ids = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(earliest_doc_ids, excerpt_ids, runs["doc_id"])
    return excerpt_ids, distinct, earliest_doc_ids


def _pack_known_duplicates(runs: Runs) -> pa.Table:
    """Pack runs known to occur in an earlier document, without assigning a bucket."""
    return pack_records(
        np.zeros(len(runs["key"]), np.int32), runs, STORED_PACKED_ROW_BYTES
    ).drop_columns("bucket")


def _partition_excerpts(runs: Runs, excerpts: pa.Array, blocks: np.ndarray) -> pa.Table:
    """Pack excerpts by block, deduplicating map-side so a heavily duplicated passage does not skew any block.

    A run whose entire excerpt occurs in an earlier document of the same chunk is emitted without bucket or text.
    """
    excerpt_ids, _, earliest_doc_ids = _deduplicate_excerpts(runs, excerpts)
    is_duplicate = earliest_doc_ids[excerpt_ids] < runs["doc_id"]
    candidates = _select_runs(runs, ~is_duplicate) | {
        "text": excerpts.filter(~is_duplicate)
    }
    packed = pack_records(blocks[~is_duplicate], candidates, STORED_PACKED_ROW_BYTES)
    duplicates = _pack_known_duplicates(_select_runs(runs, is_duplicate))
    with_sizes = packed.append_column("bytes", pc.binary_length(packed["text"]))
    return pa.concat_tables([with_sizes, duplicates], promote_options="default")


def _extract_excerpts(texts: pa.Table, length: int, blocks: int) -> pa.Table:
    packed = pc.list_flatten(texts["runs"]).to_numpy()
    rows = pc.list_parent_indices(texts["runs"]).to_numpy()
    data, offsets = arrays.flatten_to_bytes(texts["text"])
    runs = {
        "key": texts["key"].to_numpy()[rows],
        "doc_id": texts["doc_id"].to_numpy()[rows],
        "start": (packed >> (_ROUTE_BITS + 8)).astype(np.int32),
        "suffixes": (packed >> _ROUTE_BITS).astype(np.uint8),
    }
    starts = offsets[rows] + runs["start"]
    lengths = _excerpt_lengths(runs, length)
    # On a key collision, documents also receive each other's runs. These are harmless as long as they are in bounds.
    in_bounds = starts + lengths <= offsets[rows + 1]
    excerpts = arrays.substrings(data, starts[in_bounds], lengths[in_bounds])
    return _partition_excerpts(
        _select_runs(runs, in_bounds),
        excerpts,
        packed[in_bounds] % (1 << _ROUTE_BITS) % blocks,
    )


def _unpack_excerpts(packed: pa.Table, length: int) -> tuple[Runs, pa.Array]:
    runs = unpack_records(packed, _RUN_FIELDS)
    offsets = arrays.lengths_to_offsets(_excerpt_lengths(runs, length))
    return runs, arrays.binary_array(
        arrays.flatten_to_bytes(packed["text"])[0], offsets
    )


def _find_earliest_doc_ids(runs: Runs, excerpts: pa.Array, length: int) -> np.ndarray:
    """Sort a block's suffixes and return, for each, the earliest document id with the same ``length``-byte prefix."""
    excerpt_ids, distinct, earliest_doc_ids = _deduplicate_excerpts(runs, excerpts)
    text, offsets = arrays.flatten_to_bytes(distinct)
    suffix_counts = np.diff(offsets) - length + 1
    suffixes = arrays.concat_ranges(offsets[:-1], suffix_counts)
    earliest_doc_ids = np.repeat(earliest_doc_ids, suffix_counts)
    prefixes = arrays.sliding_byte_windows(text, f"S{length}")
    for order in sort_suffixes(text, suffixes):
        is_group_start = arrays.run_start_mask(prefixes[suffixes[order]])
        earliest_doc_ids[order] = np.minimum.reduceat(
            earliest_doc_ids[order], np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
    return earliest_doc_ids[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(suffix_counts)[excerpt_ids], runs["suffixes"]
        )
    ]


def _find_duplicate_runs(runs: Runs, earliest_doc_ids: np.ndarray) -> Runs:
    """Return the subranges of ``runs`` whose suffixes have a match in an earlier document."""
    run_offsets = arrays.lengths_to_offsets(runs["suffixes"])
    starts, ends = arrays.find_true_runs(
        earliest_doc_ids < np.repeat(runs["doc_id"], runs["suffixes"]), run_offsets
    )
    run_ids = np.searchsorted(run_offsets, starts, "right") - 1
    matched = _select_runs(runs, run_ids)
    match_starts = matched["start"] + starts - run_offsets[run_ids]
    suffix_counts = ends - starts
    return matched | {
        "start": match_starts.astype(np.int32),
        "suffixes": suffix_counts.astype(np.uint8),
    }


def _split_into_slices(crowded: pa.Table, length: int, most_suffixes: int) -> pa.Table:
    runs, excerpts = _unpack_excerpts(crowded, length)
    return pack_records(
        arrays.lengths_to_offsets(runs["suffixes"])[:-1] // most_suffixes,
        runs | {"text": excerpts},
    )


def _extract_distinct_prefixes(
    packed_slice: pa.Table, length: int
) -> tuple[Runs, np.ndarray, pa.Array, np.ndarray]:
    """Return a slice's runs and the ``_deduplicate_excerpts`` result for their suffixes' ``length``-byte prefixes."""
    runs, excerpts = _unpack_excerpts(packed_slice, length)
    text, offsets = arrays.flatten_to_bytes(excerpts)
    prefixes = arrays.sliding_byte_windows(text, f"V{length}")[
        arrays.concat_ranges(offsets[:-1], runs["suffixes"])
    ]
    prefix_docs = {"doc_id": np.repeat(runs["doc_id"], runs["suffixes"])}
    return runs, *_deduplicate_excerpts(
        prefix_docs, arrays.binary_array(prefixes, np.arange(len(prefixes) + 1))
    )


def _build_prefix_lookups(slices: pa.Table, length: int, blocks: int) -> pa.Table:
    """Emit each distinct prefix as a single-suffix run, with its slice as ``key`` and its index there as ``start``."""
    lookups = []
    for row, slice_id in enumerate(slices["slice"].to_pylist()):
        _, _, prefixes, earliest_doc_ids = _extract_distinct_prefixes(
            slices[row : row + 1], length
        )
        words = arrays.sliding_byte_windows(arrays.flatten_to_bytes(prefixes)[0], "<u8")
        hashes = np.uint64(0)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = arrays.mix64(hashes + words[offset::length])
        values = np.broadcast_arrays(
            slice_id, earliest_doc_ids, np.arange(len(prefixes)), 1
        )
        runs = {
            name: value.astype(dtype)
            for (name, dtype), value in zip(_RUN_FIELDS.items(), values, strict=True)
        }
        lookups.append(pack_records(hashes % blocks, runs | {"text": prefixes}))
    return pa.concat_tables(lookups)


def _resolve_prefix_lookups(block: pa.Table, length: int) -> pa.Table:
    lookups, prefixes = _unpack_excerpts(block, length)
    earliest_doc_ids = _find_earliest_doc_ids(lookups, prefixes, length)
    has_earlier_doc = earliest_doc_ids < lookups["doc_id"]
    results = pack_records(
        lookups["key"][has_earlier_doc],
        {
            "string": lookups["start"][has_earlier_doc],
            "earliest": earliest_doc_ids[has_earlier_doc],
        },
    )
    return results.rename_columns({"bucket": "slice"})


def _apply_lookup_results(_: dict, rows: pa.Table, length: int) -> pa.Table:
    """Apply a slice's lookup results and pack the runs that occur in an earlier document, without a bucket."""
    runs, prefix_ids, _, earliest_doc_ids = _extract_distinct_prefixes(rows, length)
    results = unpack_records(rows, {"string": "i4", "earliest": "i8"})
    earliest_doc_ids[results["string"]] = results["earliest"]
    return _pack_known_duplicates(
        _find_duplicate_runs(runs, earliest_doc_ids[prefix_ids])
    )


def _find_duplicates_in_skewed_blocks(
    crowded: DataFrame, length: int, blocks: int
) -> DataFrame:
    """Find duplicate runs, shuffling each prefix once per slice however often it repeats within or across documents."""
    split_fn = partial(_split_into_slices, length=length, most_suffixes=SLICE_SUFFIXES)
    slices = map_chunks(crowded, split_fn, _EXCERPT_SCHEMA).drop("bucket", "bytes")
    slices = stored(
        slices, "slices", "zstd", number_col="slice", group_rows=_SLICES_PER_READ
    )
    repartitioned = slices.repartition(shuffle_partitions(slices), "slice")
    lookups = map_chunks(
        repartitioned,
        partial(_build_prefix_lookups, length=length, blocks=blocks),
        _EXCERPT_SCHEMA,
        size=SLICE_SUFFIXES,
    )
    results = map_buckets(
        lookups,
        partial(_resolve_prefix_lookups, length=length),
        "slice bigint, string binary, earliest binary",
    )
    slices_with_results = union_all([slices, results]).repartition(
        shuffle_partitions(slices), "slice"
    )
    return stored(
        map_groups(
            slices_with_results,
            ["slice"],
            partial(_apply_lookup_results, length=length),
            _EXCERPT_SCHEMA,
        ),
        "copies",
    )


def _runs_to_spans(runs: Runs, length: int, buckets: int) -> pa.Table:
    """Convert ``runs`` to the byte spans they cover, each packed into one long: start, then end."""
    starts = runs["start"].astype(np.int64)
    spans = (starts << 32) | (starts + _excerpt_lengths(runs, length))
    return _partition_by_document(
        {"key": runs["key"], "doc_id": runs["doc_id"], "value": spans}, buckets
    )


def _match_block(block: pa.Table, length: int, buckets: int) -> pa.Table:
    """Return the spans in a block that also occur in an earlier document."""
    runs, excerpts = _unpack_excerpts(block, length)
    return _runs_to_spans(
        _find_duplicate_runs(runs, _find_earliest_doc_ids(runs, excerpts, length)),
        length,
        buckets,
    )


def _merge_spans(bucket: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each document."""
    matches = unpack_records(bucket, _MATCH_FIELDS)
    matches = _select_runs(matches, np.lexsort((matches["doc_id"], matches["key"])))
    is_doc_start = arrays.run_start_mask(matches["key"]) | arrays.run_start_mask(
        matches["doc_id"]
    )
    row_bits = (np.cumsum(is_doc_start) - 1) << 32
    starts = np.sort(row_bits | (matches["value"] >> 32))
    ends = np.sort(row_bits | (matches["value"] & 0xFFFFFFFF))
    is_span_start = np.append(True, starts[1:] > ends[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    merged = arrays.list_array(
        spans, np.searchsorted(starts >> 32, np.arange(is_doc_start.sum() + 1))
    )
    return pa.table(
        {
            "key": matches["key"][is_doc_start],
            "doc_id": matches["doc_id"][is_doc_start],
            "spans": merged,
        }
    )


def _build_excerpt_blocks(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Return packed excerpts in blocks of bounded size, plus the known duplicates with a null bucket."""
    anchor_schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in _ANCHOR_FIELDS)]
    )
    anchors = map_chunks(
        texts.drop("doc_id"),
        partial(_partition_by_anchor, length=length, buckets=buckets),
        anchor_schema,
    )
    repeated = map_buckets(
        anchors, partial(_find_repeated_runs, buckets=buckets), _MATCH_SCHEMA
    )
    runs = stored(
        map_buckets(
            repeated, _group_runs_by_document, "key bigint, runs array<bigint>"
        ),
        "repeated-runs",
    )

    run_count = runs.agg(F.sum(F.size("runs"))).first()[0] or 0
    num_blocks = bucket_count(texts, run_count * length * 5 // 4, BLOCK_BYTES)
    extract_fn = partial(_extract_excerpts, length=length, blocks=num_blocks)
    excerpts = stored(
        map_chunks(texts.join(runs, "key"), extract_fn, _EXCERPT_SCHEMA),
        "excerpts",
        codec="zstd",
    )

    block_sizes = excerpts.groupBy("bucket").agg(F.sum("bytes").alias("block_bytes"))
    skewed_blocks = block_sizes.filter(F.col("block_bytes") > 3 * BLOCK_BYTES)
    skewed_bytes = skewed_blocks.agg(F.sum("block_bytes")).first()[0]
    if not skewed_bytes:
        return excerpts
    skewed_blocks = stored(skewed_blocks.select("bucket"), "crowded-blocks")
    num_lookup_blocks = bucket_count(texts, skewed_bytes * length, BLOCK_BYTES)
    duplicates = _find_duplicates_in_skewed_blocks(
        skew_safe_join(excerpts, skewed_blocks, ["bucket"], "semi"),
        length,
        num_lookup_blocks,
    )
    return skew_safe_join(excerpts, skewed_blocks, ["bucket"], "anti").unionByName(
        duplicates
    )


def find_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``spans``: the UTF-8 byte ranges covered by ``length``-byte substrings that also occur under a smaller id.

    ``spans`` lists the maximal ranges in order, each with ``start`` and exclusive ``end``. Matches never cross
    document boundaries and are computed on the original input. Every row is returned, and an existing ``spans``
    column is replaced. Null, empty and short texts have no spans, and long texts are not truncated. Repeats
    within a document, or between rows with the same id, are ignored. Rows with a null id are excluded from
    matching. Empty input produces empty output.
    """
    if length < MIN_REPEAT_LENGTH:
        raise ValueError(f"length must be at least {MIN_REPEAT_LENGTH}, not {length}")
    doc_id = F.col(id_col).cast("bigint")
    key = F.xxhash64(doc_id, text_col)
    texts = docs.select(
        key.alias("key"), doc_id.alias("doc_id"), F.col(text_col).alias("text")
    )
    texts = texts.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {length}")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(texts, 4 * text_bytes // length, BUCKET_ANCHORS)
    excerpts = _build_excerpt_blocks(texts, length, buckets)

    blocks = excerpts.filter("bucket IS NOT NULL")
    duplicates = excerpts.filter("bucket IS NULL").select(*_RUN_FIELDS)
    matched_spans = map_buckets(
        blocks, partial(_match_block, length=length, buckets=buckets), _MATCH_SCHEMA
    )
    duplicate_spans = map_chunks(
        duplicates,
        lambda chunk: _runs_to_spans(
            unpack_records(chunk, _RUN_FIELDS), length, buckets
        ),
        _MATCH_SCHEMA,
    )
    spans = map_buckets(
        matched_spans.union(duplicate_spans), _merge_spans, _SPAN_SCHEMA
    )
    joined = nest_columns(docs, key=key, doc_id=doc_id).join(
        stored(spans, "repeats"), ["key", "doc_id"], "left"
    )
    return unnest_columns(
        joined.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(data))
        return F.substring(data, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
    )


def remove_span_bytes(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which may split a character. Null text yields no bytes."""
    return let(text.cast("binary"), lambda data: _remove_spans(data, spans)).cast(
        "binary"
    )


def remove_span_text(text: Column, spans: Column) -> Column:
    """Remove the characters of ``text`` that lie entirely inside ``spans``. Null text stays null."""

    def remove_characters(data: Column) -> Column:
        def find_char_boundary(offset: Column, direction: int) -> Column:
            candidates = F.array(*(offset + direction * step for step in range(4)))
            return F.filter(
                candidates,
                lambda pos: ~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
            )[0]

        def align_span(span: Column) -> Column:
            return F.struct(
                find_char_boundary(span["start"], 1).alias("start"),
                find_char_boundary(span["end"], -1).alias("end"),
            )

        return let(
            F.transform(spans, align_span),
            lambda aligned_spans: _remove_spans(data, aligned_spans),
        )

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), remove_characters)
    ).otherwise(text)
