"""Nearest neighbours by inner product, from randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

A vector is centred, rotated at random and kept as the signs of its coordinates, with three scalars that make
an unbiased estimate of its inner product with any query and bound that estimate's error. A search estimates
all rows from their codes, and computes exact scores only where the bound leaves a row a chance.

Rows and queries are cut into blocks of bounded size, and every block of queries meets every block of rows. The blocks
of rows are searched in passes of growing size, and each query takes the score to beat from one pass into the next.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.llm import arrays
from weekwatch.llm.batches import map_buckets, map_chunks
from weekwatch.llm.frames import stored

BLOCK_BYTES = 16 << 20

_PASS_GROWTH = 4
_ROUNDING_TOLERANCE = 1e-9
_CODES_SCHEMA = "id bigint, vector array<double>, code binary, scale double, spread double, offset double"
_RESULT_SCHEMA = "query_id bigint, query_key bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Quantizer:
    """The centre of the vectors, and orthonormal rows that rotate them into as many coordinates as a code has bits."""

    centre: np.ndarray
    rotation: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    quantizer: Quantizer
    codes: DataFrame
    size: int


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    named = vectors.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    finite = "forall(vector, x -> abs(x) < double('Infinity'))"
    return named.filter(f"id IS NOT NULL AND {finite} AND exists(vector, x -> x != 0)")


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The first ``width`` components of each vector, with zeros for those that it lacks."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _encode(rows: pa.Table, quantizer: Quantizer) -> pa.Table:
    residuals = (
        _to_padded_matrix(rows["vector"], len(quantizer.centre)) - quantizer.centre
    )
    rotated = residuals @ quantizer.rotation
    bits = rotated.shape[1]
    squared_norms = (residuals**2).sum(axis=1)
    sums = np.abs(rotated).sum(axis=1)
    scale = np.divide(squared_norms, sums, out=np.zeros(len(rows)), where=sums > 0)
    corrections = {
        "code": arrays.binary_array(
            np.packbits(rotated > 0), np.arange(len(rows) + 1) * (bits // 8)
        ),
        "scale": scale,
        "spread": np.sqrt(np.maximum(bits * scale**2 - squared_norms, 0) / (bits - 1)),
        "offset": residuals @ quantizer.centre,
    }
    return pa.table({"id": rows["id"], "vector": rows["vector"]} | corrections)


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least_bits: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Encode every row, in as many bits as the longest vector has components, and at least ``least_bits``.

    Rows take no part if their id is null, or their vector is null, all zeros, or has a null or non-finite
    component. Shorter vectors count as padded with zeros, repeated rows count each, and other columns are ignored.
    """
    rows = _filter_valid_vectors(vectors, id_col, vector_col)
    components = (
        rows.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col"), F.count("*"))
        .collect()
    )
    size = max((count for _, _, count in components), default=0)
    centre = np.array([total / size for _, total, _ in sorted(components)] or [0.0])
    bits = 64 * -(-max(len(centre), least_bits) // 64)
    basis, triangle = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, len(centre)))
    )
    quantizer = Quantizer(centre, (basis * np.sign(np.diag(triangle))).T)
    codes = stored(
        map_chunks(
            rows, partial(_encode, quantizer=quantizer), _CODES_SCHEMA, size=1 << 20
        ),
        "codes",
    )
    return VectorIndex(quantizer, codes, size)


def _row_terms(rows: pa.Table, vectors: np.ndarray, quantizer: Quantizer) -> np.ndarray:
    """The factors that each row brings to its estimates and error bounds. Its signs are rotated back, once for all."""
    centre = quantizer.centre
    rotation = quantizer.rotation
    scale, spread, offset = (
        rows[name].to_numpy() for name in ("scale", "spread", "offset")
    )
    codes = arrays.flatten_to_bytes(rows["code"])[0].reshape(
        len(rows), rotation.shape[1] // 8
    )
    parts = np.array_split(codes, 1 + 8 * len(rows) * rotation.shape[1] // BLOCK_BYTES)
    directions = np.concatenate(
        [(2.0 * np.unpackbits(part, axis=1) - 1) @ rotation.T for part in parts]
    )
    rounding = _ROUNDING_TOLERANCE * (
        np.linalg.norm(vectors, axis=1) + np.linalg.norm(centre)
    )
    return np.column_stack([scale[:, None] * directions, offset, spread, rounding])


def _query_terms(
    queries: np.ndarray, centre: np.ndarray, confidence: float
) -> np.ndarray:
    """Multiplied with ``_row_terms``, these give the most that a row may score above the centre."""
    residuals = queries - centre
    sizes = np.hypot(np.linalg.norm(queries, axis=1), np.linalg.norm(centre))
    return np.column_stack(
        [
            residuals,
            np.ones(len(queries)),
            confidence * np.linalg.norm(residuals, axis=1),
            sizes,
        ]
    )


def _score_upper_bounds(
    query_terms: np.ndarray, row_terms: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Each query's products with all rows, in single precision but never too low, and the unit that they are in."""
    single = np.finfo(np.float32)
    ranges = np.abs(row_terms).max(axis=0, initial=np.finfo(float).tiny)
    units = np.abs(query_terms * ranges).max(axis=1, initial=np.finfo(float).tiny)

    def with_margin(terms: np.ndarray) -> np.ndarray:
        margin = np.sqrt(
            terms.shape[1] * single.eps * (terms**2).sum(axis=1) + single.tiny
        )
        return np.column_stack([terms, margin]).astype(np.float32)

    queries = with_margin(query_terms * ranges / units[:, None])
    rows = with_margin(row_terms / ranges)
    step = max(1, BLOCK_BYTES // (4 * max(len(rows), 1)))
    for start in range(0, len(queries), step):
        yield from zip(
            queries[start : start + step] @ rows.T,
            units[start : start + step].tolist(),
            strict=True,
        )


def _search_cell(
    cell: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    """The ``k`` nearest of a block of rows for each of a block of queries, but none below the query's ``floor``.

    Queries are the rows without a code.
    """
    centre = quantizer.centre
    is_query = cell["code"].is_null()
    rows = cell.filter(pc.invert(is_query))
    queries = cell.filter(is_query)
    vectors, wanted = (
        _to_padded_matrix(side["vector"], len(centre)) for side in (rows, queries)
    )
    ids = rows["id"].to_numpy()
    floors = queries["floor"].fill_null(-np.inf).to_pylist()
    bounds = _score_upper_bounds(
        _query_terms(wanted, centre, confidence), _row_terms(rows, vectors, quantizer)
    )

    found = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    for query_id, query, floor, (ceilings, unit) in zip(
        queries["id"].to_numpy(), wanted, floors, bounds, strict=True
    ):
        at_centre = float(query @ centre)
        bar = (floor - at_centre) / unit
        if floor == -np.inf and len(others := np.flatnonzero(ids != query_id)) > 2 * k:
            favourites = others[np.argpartition(ceilings[others], -2 * k)[-2 * k :]]
            reached = float(np.sort(vectors[favourites] @ query)[-k])
            bar = min((reached - at_centre) / unit, ceilings[favourites].min())
        chosen = np.flatnonzero(ceilings >= bar)
        exact = (vectors.take(chosen, axis=0) * query).sum(axis=1)
        near = np.flatnonzero((exact >= floor) & (ids[chosen] != query_id))
        nearest = near[np.lexsort((ids[chosen[near]], -exact[near]))[:k]]
        found.append(ids[chosen[nearest]])
        scores.append(exact[nearest])
    asked = np.repeat(
        np.arange(len(queries)), np.array([len(own) for own in found[1:]], np.int64)
    )
    keys = {
        "query_id": queries["id"].take(asked),
        "query_key": queries["query_key"].take(asked),
    }
    return pa.table(
        keys | {"vec_id": np.concatenate(found), "score": np.concatenate(scores)}
    )


def _iter_block_ranges(blocks: int) -> Iterator[range]:
    """The numbers of all blocks in stretches of growing length, beginning with one block."""
    start, stop = 0, 1
    while start < blocks:
        yield range(start, min(stop, blocks))
        start, stop = stop, stop * _PASS_GROWTH


def _replicate_to_cells(side: DataFrame, other_blocks: int, cell: str) -> DataFrame:
    """A copy of each row for every block of the ``other`` side. ``cell`` is SQL of that and the row's ``own`` block."""
    copies = side.selectExpr("*", f"explode(sequence(0, {other_blocks - 1})) AS other")
    return copies.withColumn("bucket", F.expr(f"int({cell})")).drop("own", "other")


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    confidence: float = 3.0,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and exact ``score`` of each query's ``k`` nearest rows, or all if fewer.

    A row is missed only if its estimate is too low by over ``confidence`` standard errors. Ties go to the smaller
    id, and rows with the query's own id are left out. Queries that could not be indexed have no result, a
    repeated one is searched once, and those that share only their id each get their own ranking.
    """
    asked = _filter_valid_vectors(queries, id_col, vector_col).distinct()
    asked = stored(asked.withColumn("query_key", F.xxhash64("id", "vector")), "queries")
    block_rows = max(1, BLOCK_BYTES // (8 * max(len(index.quantizer.centre), 3 * k)))
    row_blocks = max(1, -(-index.size // block_rows))
    codes = index.codes.withColumn(
        "own", F.expr(f"pmod(xxhash64(id, code), {row_blocks})")
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    asked_count = asked.count()
    search = partial(
        _search_cell, quantizer=index.quantizer, k=k, confidence=confidence
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    )

    def found_in(blocks: range, with_floors: DataFrame) -> DataFrame:
        query_blocks = max(-(-asked_count // block_rows), -(-cores // len(blocks)))
        rows = codes.filter(F.col("own").between(blocks[0], blocks[-1]))
        rows = _replicate_to_cells(
            rows, query_blocks, f"other * {len(blocks)} + own - {blocks[0]}"
        )
        dealt = with_floors.withColumn(
            "own", F.expr(f"pmod(query_key, {query_blocks})")
        )
        dealt = _replicate_to_cells(dealt, len(blocks), f"own * {len(blocks)} + other")
        return map_buckets(
            rows.unionByName(dealt, allowMissingColumns=True), search, _RESULT_SCHEMA
        )

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    first, *later = _iter_block_ranges(row_blocks)
    nearest = best(
        found_in(first, asked.withColumn("floor", F.lit(None).cast("double")))
    )
    for blocks in later:
        nearest = stored(nearest, "nearest")
        floors = nearest.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "query_key", "score AS floor"
        )
        found = found_in(blocks, asked.join(floors, ["id", "query_key"], "left"))
        nearest = best(found.unionByName(nearest.drop("rank")))
    return nearest.select("query_id", "rank", "vec_id", "score")
