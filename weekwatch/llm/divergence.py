"""Term distribution divergence between the sources of a language, and each source's most distinctive terms.

Every metric is a sum or a ranking over terms, so it is computed per ``term_counts`` shard. Languages with many
sources are also partitioned into tiles of sources, so a task holds one shard of at most two tiles.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.llm.batches import map_groups
from weekwatch.llm.frames import stored
from weekwatch.llm.term_counts import TermCounts, count_terms, dense_counts
from weekwatch.operators.joins import skew_safe_join
from weekwatch.session import union_all

TILE_SOURCES = 64

_RESULT_SCHEMA = "lang string, source string, item binary, value bigint"


@dataclass(frozen=True)
class DivergenceSettings:
    """``least_documents`` is the minimum document frequency of a term within its language. ``smoothing`` is added to
    every count, and ``top_terms`` is the number of terms reported per source.
    """

    least_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50


def billionths(counts: np.ndarray, mass: int) -> np.ndarray:
    """Compute ``1 + floor(10**9 * counts / mass)`` by long division, which is exact for any mass below 9 * 10**15."""
    quotient = np.zeros_like(counts)
    remainder = counts
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, max(mass, 1))
        quotient = quotient * 1000 + digits
    return 1 + quotient


def _smoothed_probabilities(rows: pa.Table, smoothing: int) -> np.ndarray:
    """Return a shard's smoothed term probabilities in billionths, with one row per input row and one column per slot."""
    size = rows["size"][0].as_py()
    masses = rows["mass"].to_pylist()
    counts = (dense_counts(rows[i : i + 1], size) + smoothing for i in range(len(rows)))
    return np.array(list(map(billionths, counts, masses)))


def _build_shard_grid(
    docs: DataFrame, term_counts: TermCounts, smoothing: int
) -> DataFrame:
    """Build one row per shard for each source and for the language overall, including shards without counts.

    ``mass`` is the smoothed total across all shards. A language with no terms gets one empty shard.
    """
    totals_df = union_all(
        [
            docs.select("lang", "source"),
            term_counts.counts.select("lang", "source", "total"),
        ]
    )
    totals_df = stored(
        totals_df.groupBy("lang", "source").agg(
            F.expr("coalesce(sum(total), 0) AS total")
        ),
        "source-totals",
    )
    languages = union_all(
        [totals_df, term_counts.shards.select("lang", "shard", "size")]
    ).groupBy("lang")
    languages = languages.agg(
        F.expr(f"ceil(count(source) / {TILE_SOURCES}) AS tiles"),
        F.sum("size").alias("terms"),
    )
    shards = languages.join(
        term_counts.shards.select("lang", "shard", "size"), "lang", "left"
    ).fillna(0)
    grid_df = skew_safe_join(
        totals_df, stored(shards, "language-shards"), ["lang"]
    ).selectExpr(
        "lang",
        "source",
        "shard",
        "size",
        "tiles",
        "pmod(xxhash64(source), tiles) AS tile",
        f"total + {smoothing} * terms AS mass",
    )
    join_key = F.struct("lang", "source", "shard").alias("key")
    counts = term_counts.counts.select(join_key, "slots", "counts").hint("merge")
    return grid_df.select(join_key, "*").join(counts, "key", "left").drop("key")


def _partial_distances(key: dict, rows: pa.Table, smoothing: int) -> pa.Table:
    """Compute one shard's contribution to the L1 distance from each source in tile ``own`` to each in tile ``other``."""
    probs = _smoothed_probabilities(rows, smoothing)
    tiles = rows["tile"].to_numpy()
    left = np.flatnonzero(tiles == key["own"])
    right = np.flatnonzero(tiles == key["other"])
    distances = np.array(
        [np.abs(probs[right] - probs[i]).sum(axis=1) for i in left], np.int64
    ).ravel()
    sources = rows["source"].take(np.repeat(left, len(right)))
    other_sources = rows["source"].take(np.tile(right, len(left)))
    return pa.table(
        {
            "lang": pa.repeat(key["lang"], len(distances)),
            "source": sources,
            "item": other_sources,
            "value": distances,
        }
    )


def _pairwise_distances(grid_df: DataFrame, audit: DivergenceSettings) -> DataFrame:
    tile_pairs_df = grid_df.withColumn(
        "partner", F.expr("explode(sequence(0L, tiles - 1))")
    )
    tile_pairs_df = tile_pairs_df.withColumns(
        {"own": F.least("tile", "partner"), "other": F.greatest("tile", "partner")}
    )
    keys = ["lang", "shard", "own", "other"]
    compute_distances = partial(_bidirectional_distances, smoothing=audit.smoothing)
    shard_distances_df = map_groups(
        tile_pairs_df, keys, compute_distances, _RESULT_SCHEMA
    ).filter("binary(source) != item")
    return shard_distances_df.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _bidirectional_distances(key: dict, rows: pa.Table, smoothing: int) -> pa.Table:
    forward = _partial_distances(key, rows, smoothing)
    reverse = forward.rename_columns({"source": "item", "item": "source"}).select(
        forward.column_names
    )
    return (
        forward if key["own"] == key["other"] else pa.concat_tables([forward, reverse])
    )


def _top_terms_in_shard(
    key: dict, rows: pa.Table, audit: DivergenceSettings
) -> pa.Table:
    """For each source in a tile, return the shard's terms whose probability most exceeds the language baseline."""
    rows = rows.sort_by("source", null_placement="at_start")
    (baseline, *source_probs), terms = (
        _smoothed_probabilities(rows, audit.smoothing),
        rows["terms"][0].values,
    )
    results = [
        pa.table(
            {"source": rows["source"][:0], "item": terms[:0], "value": baseline[:0]}
        )
    ]
    for i, probs in enumerate(source_probs, start=1):
        overrepresented = np.flatnonzero(
            (probs > baseline) & (dense_counts(rows[i : i + 1], len(probs)) > 0)
        )
        source = pa.repeat(rows["source"][i], len(overrepresented))
        excess = (probs - baseline)[overrepresented]
        candidates = pa.table(
            {"source": source, "item": terms.take(overrepresented), "value": excess}
        )
        results.append(
            candidates.sort_by([("value", "descending"), ("item", "ascending")])[
                : audit.top_terms
            ]
        )
    top_terms = pa.concat_tables(results)
    return top_terms.append_column("lang", pa.repeat(key["lang"], len(top_terms)))


def _find_distinctive_terms(
    grid_df: DataFrame, shards: DataFrame, audit: DivergenceSettings
) -> DataFrame:
    baseline_df = grid_df.filter("source IS NULL").join(
        shards.drop("size").hint("merge"), ["lang", "shard"]
    )
    baseline_df = baseline_df.withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    tiled_df = union_all(
        [baseline_df, grid_df.filter("source IS NOT NULL AND size > 0")]
    )
    return map_groups(
        tiled_df,
        ["lang", "shard", "tile"],
        partial(_top_terms_in_shard, audit=audit),
        _RESULT_SCHEMA,
    )


def source_divergence(
    docs: DataFrame,
    audit: DivergenceSettings = DivergenceSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compute pairwise source distances and distinctive terms from exact term counts over full texts.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Its probability in a source or
    language is its smoothed count over that of all retained terms, in billionths, rounded down, plus 1.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - Part 'pair': ``item`` is another source in the language, and ``value`` is the L1 distance between the two.
    - Part 'term': ``item`` is a term the source uses, and ``value`` is its probability there minus the language's.

    ``rank`` starts at 1 for each source and part, ordered by descending value and then the item's UTF-8 bytes. Null
    texts, languages and sources are treated as empty strings. Sources with no terms are still compared, and all
    distances are 0 in a language with no retained terms. Texts may be of any length, rows are not deduplicated,
    other columns are ignored, and empty input produces no rows.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(
        *(
            F.coalesce(docs[input_col].cast("string"), F.lit("")).alias(name)
            for name, input_col in columns.items()
        )
    )
    term_counts = count_terms(docs, audit.least_documents)
    grid_df = _build_shard_grid(docs, term_counts, audit.smoothing)
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )

    def rank_results(results_df: DataFrame, part: str) -> DataFrame:
        label_exprs = ["lang", "source", f"'{part}' AS part", "string(item) AS item"]
        return results_df.withColumn("rank", rank).selectExpr(
            *label_exprs, "value", "rank"
        )

    top_terms_df = rank_results(
        _find_distinctive_terms(grid_df, term_counts.shards, audit), "term"
    ).filter(F.col("rank") <= audit.top_terms)
    return rank_results(_pairwise_distances(grid_df, audit), "pair").union(top_terms_df)
