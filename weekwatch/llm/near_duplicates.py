"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Identical texts are collapsed into one *node*. Nodes whose sketches match on a band share an LSH bucket, and all
buckets with the same minimum node form a candidate *cluster* (the ``circle`` column). Candidate pairs are never
materialized: a cluster's texts are grouped into bounded-size *cells*, where their full shingle sets are compared
and only links that merge two connected components are kept.

A cluster too large for one cell is split into *tiles* and first linked within each tile, which connects a large
group of near duplicates at linear cost. Texts that are candidates only because of shared boilerplate are then
pruned by an exact bound based on their number of unshared shingles. Remaining nodes outside the cluster's largest
component are compared with the rest of the cluster, so no candidate is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.llm import arrays, shingles
from weekwatch.llm.batches import (
    BATCH_BYTES,
    bucket_count,
    map_buckets,
    map_chunks,
    pack_records,
    unpack_records,
)
from weekwatch.llm.frames import (
    StoreFn,
    nest_columns,
    make_store_fn,
    stored,
    unnest_columns,
)
from weekwatch.operators.components import connected_components
from weekwatch.operators.joins import hot_keys_from_counts, skew_safe_join

TILE_BYTES = 2 << 20

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked if the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``.

    LSH misses a pair of similarity s with a probability of about ``(1 - s ** band_width) ** bands``. With
    the defaults that is under one in a million at 0.8. A lower threshold needs more or narrower bands.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_width: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_width) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"Sizes must be positive and the threshold in (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot reject a similarity exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).substr(1, 16)


def _compute_lsh_bands(texts: pa.Table, likeness: SimilaritySettings) -> pa.Table:
    hashes, sizes = shingles.hash_shingles(texts["text"], likeness.words)
    sketches = shingles.similarity_sketches(
        hashes, sizes, likeness.bands * likeness.band_width
    )
    keys = shingles.band_keys(sketches[sizes > 0], likeness.bands)
    bands = arrays.list_array(
        keys.ravel(), arrays.lengths_to_offsets((sizes > 0) * likeness.bands)
    )
    return texts.append_column("n_shingles", pa.array(sizes)).append_column(
        "bands", bands
    )


def _link_cells(members: pa.Table, likeness: SimilaritySettings) -> pa.Table:
    """Return spanning links for each cell's similar texts, compared within its single tile or across its two tiles."""
    shingle_ids, sizes = shingles.factorize_shingles(members["text"], likeness.words)
    offsets = arrays.lengths_to_offsets(sizes)
    shingle_mask = np.zeros(shingle_ids.max() + 1, bool)
    shared_counts = np.add.reduceat(
        np.bincount(shingle_ids)[shingle_ids] > 1, offsets[:-1], dtype=np.int64
    )
    nodes, tiles, components = (
        members[name].to_numpy().copy() for name in ("node", "tile", "component")
    )
    numerator, denominator = likeness.ratio

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return denominator * overlap >= numerator * (
            sizes[row] + sizes[candidates] - overlap
        )

    cell_starts = np.flatnonzero(arrays.run_start_mask(members["cell"].to_numpy()))
    links = []
    for start, end in pairwise([*cell_starts, len(members)]):
        second_tile_start = start + np.searchsorted(
            tiles[start:end], tiles[start], "right"
        )
        for row in range(start, min(second_tile_start, end - 1)):
            candidates = np.arange(
                second_tile_start if second_tile_start < end else row + 1, end
            )
            candidates = candidates[components[candidates] != components[row]]
            candidates = candidates[
                meets_threshold(
                    np.minimum(shared_counts[candidates], shared_counts[row]),
                    row,
                    candidates,
                )
            ]
            if not len(candidates):
                continue
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            shingle_mask[row_shingles] = True
            hits = shingle_mask[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], sizes[candidates])
                ]
            ]
            shingle_mask[row_shingles] = False
            overlap = np.add.reduceat(
                hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[meets_threshold(overlap, row, candidates)]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            links.extend((nodes[row], node) for node in nodes[matches[first_indices]])
            components[start:end][
                np.isin(components[start:end], matched_components)
            ] = components[row]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _verify_candidate_links(
    members: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Join ``members`` (``cell``, ``tile``, ``node``, ``component``) to their texts and return verified links."""
    cells = (
        members.join(texts, "node")
        .repartition("cell")
        .sortWithinPartitions("cell", "tile", "node")
    )
    link_fn = partial(_link_cells, likeness=likeness)
    return map_chunks(
        cells, link_fn, "a bigint, b bigint", _CHUNK_BYTES, unsplit="cell"
    )


def _skew_join_with_counts(
    rows: DataFrame, lookup: DataFrame, key: str, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run ``skew_safe_join`` using a precomputed ``count`` per key to detect hot keys."""
    return skew_safe_join(
        rows,
        lookup.drop("count"),
        [key],
        how,
        lambda _, keys: hot_keys_from_counts(counts, keys),
    )


def _build_candidate_clusters(nodes: DataFrame, store: StoreFn) -> DataFrame:
    """Return ``circle`` (cluster id), ``node`` and ``bytes`` for every node that shares an LSH bucket with another."""
    node_bands = nodes.select("node", "bytes", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("circle"), F.count("*").alias("count")
    )
    shared_buckets = store(buckets.filter("count > 1"), "buckets")
    return store(
        _skew_join_with_counts(node_bands, shared_buckets, "band", shared_buckets)
        .drop("band")
        .distinct(),
        "circles",
    )


def _tile_count(size: Column) -> Column:
    return F.ceil(size / TILE_BYTES)


def _build_single_tile_cells(
    clusters: DataFrame, large_clusters: DataFrame
) -> DataFrame:
    """Build one cell per cluster tile. The cluster's minimum node is replicated to every tile to connect them."""
    tiles_expr = "IF(node = circle, sequence(0L, tiles - 1), array(pmod(xxhash64(node, circle), tiles)))"
    return (
        skew_safe_join(clusters, large_clusters, ["circle"], "left")
        .fillna({"tiles": 1})
        .withColumn("tile", F.expr(f"explode({tiles_expr})"))
        .selectExpr(
            "concat_ws(' ', circle, tile) AS cell", "tile", "node", "node AS component"
        )
    )


def _find_shingle_owners(
    hashes: np.ndarray, nodes: np.ndarray
) -> dict[str, np.ndarray]:
    """Map each distinct shingle to the node that contains it, or to -1 if it occurs in multiple nodes."""
    shingle_ids, unique_hashes = arrays.factorize(hashes)
    owners = np.empty(len(unique_hashes), np.int64)
    owners[shingle_ids] = nodes
    return {
        "shingle": unique_hashes.to_numpy(),
        "node": np.where(np.bincount(shingle_ids) == 1, owners, -1),
    }


def _partition_shingles(
    texts: pa.Table, likeness: SimilaritySettings, buckets: int
) -> pa.Table:
    hashes, sizes = shingles.hash_shingles(texts["text"], likeness.words)
    shingle_owners = _find_shingle_owners(
        hashes, np.repeat(texts["node"].to_numpy(), sizes)
    )
    return pack_records(shingle_owners["shingle"] % buckets, shingle_owners)


def _partition_by_owner(bucket: pa.Table, buckets: int) -> pa.Table:
    owners = _find_shingle_owners(
        *unpack_records(bucket, {"shingle": "u8", "node": "i8"}).values()
    )["node"]
    owners = np.sort(owners[owners >= 0])
    return pack_records(
        arrays.mix64(owners.view(np.uint64)) % buckets, {"node": owners}
    )


def _count_unshared_shingles(bucket: pa.Table) -> pa.Table:
    nodes, counts = np.unique(
        unpack_records(bucket, {"node": "i8"})["node"], return_counts=True
    )
    return pa.table({"node": nodes, "unshared": counts})


def _find_isolated_nodes(
    texts: DataFrame, text_bytes: int, likeness: SimilaritySettings
) -> DataFrame:
    """Return the nodes with too many unshared shingles to meet the threshold with any other node in ``texts``."""
    buckets = bucket_count(texts, text_bytes, BATCH_BYTES)
    packed_schema = "bucket int, shingle binary, node binary"
    partitioned = map_chunks(
        texts,
        partial(_partition_shingles, likeness=likeness, buckets=buckets),
        packed_schema,
    )
    unshared = map_buckets(
        partitioned, partial(_partition_by_owner, buckets=buckets), packed_schema
    )
    counts = map_buckets(
        unshared, _count_unshared_shingles, "node bigint, unshared bigint"
    ).join(texts.drop("text"), "node")
    numerator, denominator = likeness.ratio
    return counts.filter(
        f"{denominator} * (n_shingles - unshared) < {numerator} * n_shingles"
    ).select("node")


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Build cells that pair nodes outside a cluster's largest component with each other and with that component."""
    component_sizes = members.groupBy("circle", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    layouts = component_sizes.groupBy("circle").agg(
        F.max(F.struct("bytes", "component"))["component"].alias("largest"),
        _tile_count(F.max("bytes")).alias("inner_tiles"),
        _tile_count(F.sum("bytes") - F.max("bytes")).alias("outer_tiles"),
    )
    unresolved_clusters = stored(layouts.filter("outer_tiles > 0"), "unsettled-circles")
    tile_expr = "IF(component = largest, outer_tiles + pmod(xxhash64(node), inner_tiles), pmod(xxhash64(node), outer_tiles))"
    partners_expr = (
        "sequence(0L, outer_tiles + IF(component = largest, 0, inner_tiles) - 1)"
    )
    cell_expr = (
        "concat_ws(' ', circle, least(tile, partner), greatest(tile, partner)) AS cell"
    )
    return (
        skew_safe_join(members, unresolved_clusters, ["circle"])
        .withColumn("tile", F.expr(tile_expr))
        .withColumn("partner", F.expr(f"explode({partners_expr})"))
        .selectExpr(cell_expr, "tile", "node", "component")
    )


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("component", F.coalesce("leader", "node"))
        .drop("leader")
    )


def _candidate_texts(
    documents: DataFrame, candidates: DataFrame, store: StoreFn
) -> DataFrame:
    """Return one text per candidate node, taken from its first document to avoid shuffling duplicates."""
    id_key = F.xxhash64("doc_id").alias("id_key")
    candidate_keys = store(
        candidates.select("node", "n_shingles", "digest", id_key), "candidates"
    )
    texts = skew_safe_join(
        documents.select("digest", id_key, "text"), candidate_keys, ["digest", "id_key"]
    )
    return store(
        texts.select("node", "n_shingles", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )


def _find_component_roots(
    nodes: DataFrame, documents: DataFrame, likeness: SimilaritySettings, store: StoreFn
) -> DataFrame:
    """Return each linked ``node`` with the root of its connected component as ``leader``."""
    clusters = _build_candidate_clusters(nodes, store)
    texts = _candidate_texts(documents, nodes.join(clusters, "node", "semi"), store)
    large_clusters = (
        clusters.groupBy("circle")
        .agg(_tile_count(F.sum("bytes")).alias("tiles"))
        .filter("tiles > 1")
    )
    large_clusters = store(large_clusters, "large-circles")
    roots = connected_components(
        store(
            _verify_candidate_links(
                _build_single_tile_cells(clusters, large_clusters), texts, likeness
            ),
            "links",
        )
    )
    total_tiles = large_clusters.agg(F.sum("tiles")).first()[0]
    if not total_tiles:
        return roots

    members = skew_safe_join(clusters, large_clusters, ["circle"], "semi")
    texts = skew_safe_join(texts, members.select("node"), ["node"], "semi")
    isolated_nodes = _find_isolated_nodes(texts, total_tiles * TILE_BYTES, likeness)
    members = store(
        _with_components(members.join(isolated_nodes, "node", "anti"), roots), "circles"
    )
    new_links = store(
        _verify_candidate_links(_tile_pairs(members), texts, likeness), "links"
    )
    return (
        roots
        if new_links.isEmpty()
        else connected_components(new_links.union(roots.select("node", "leader")))
    )


def _assign_duplicate_groups(
    docs: DataFrame, likeness: SimilaritySettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and, if it has words, its group's ``first`` row."""
    documents = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        _digest(text_col).alias("digest"),
        (F.octet_length(text_col).cast("bigint") + _ROW_BYTES).alias("bytes"),
        F.col(text_col).alias("text"),
    )
    schema = "doc_id bigint, digest binary, bytes bigint, n_shingles bigint, bands array<bigint>"
    sketches = stored(
        map_chunks(
            documents,
            partial(_compute_lsh_bands, likeness=likeness),
            schema,
            _CHUNK_BYTES,
        ),
        "sketches",
    )
    store = make_store_fn(sketches)
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "max(bytes) AS bytes",
        "first(bands) AS bands",
        "count(*) AS count",
    )
    nodes = store(
        sketches.groupBy("digest", "n_shingles").agg(*map(F.expr, agg_exprs)),
        "nodes",
        number_col="node",
    )

    nonempty_nodes = nodes.filter("n_shingles > 0").select("node", "digest", "doc_id")
    labelled = _with_components(
        nonempty_nodes, _find_component_roots(nodes, documents, likeness, store)
    )
    canonical_expr = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    ).alias("first")
    canonical = store(
        labelled.groupBy("component").agg(canonical_expr, F.count("*").alias("count")),
        "firsts",
    )
    groups = store(
        _skew_join_with_counts(labelled, canonical, "component", canonical).select(
            "digest", "first"
        ),
        "groups",
    )
    return _skew_join_with_counts(
        sketches.select("doc_id", "digest", "n_shingles"),
        groups,
        "digest",
        nodes,
        "left",
    )


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row, ignoring other input columns.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals the
    row's id. Texts are compared in full. A text that is null or has no words is never linked. Rows with duplicate
    ids are each grouped by their own text. Null ids sort last.
    """
    component_expr = "IF(first IS NULL, doc_id, first.doc_id) AS component_id"
    grouped = _assign_duplicate_groups(docs, likeness, id_col, text_col).selectExpr(
        "doc_id", "n_shingles", component_expr
    )
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` group, preserving all columns.

    Only one row is kept even if the id or the entire row is duplicated. Rows without words are always kept.
    """
    grouped = _assign_duplicate_groups(docs, likeness, id_col, text_col)
    canonical = grouped.filter(
        "first IS NULL OR (doc_id <=> first.doc_id AND digest = first.digest)"
    )
    canonical = canonical.groupBy("digest", F.xxhash64("doc_id").alias("id_key")).agg(
        F.expr("count(first) > 1 AS repeated")
    )
    canonical = stored(canonical, "kept")
    join_keys = ["digest", "id_key"]
    rows = nest_columns(
        docs, digest=_digest(text_col), id_key=F.xxhash64(F.col(id_col).cast("bigint"))
    )
    deduped = rows.join(canonical.filter("NOT repeated"), join_keys, "semi")
    duplicate_keys = canonical.filter("repeated")
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            rows.join(duplicate_keys, join_keys, "semi")
            .groupBy(*join_keys)
            .agg(F.first("row").alias("row"))
        )
    return unnest_columns(deduped)
