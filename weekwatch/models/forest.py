"""Isolation forests (Liu, Ting and Zhou, 2008), fitted in parallel in one pass over the training data.

Each tree samples a few hundred rows regardless of dataset size. A source's trees are divided into groups (the
``grove`` column). Each group gets its own hash-based sample of the training rows, just large enough for its trees,
and is fitted by one task. A forest's size is fixed by its settings, so it is safe to send to every task.

Trees are stored in a binary heap layout: node ``n`` has the children ``2n + 1`` and ``2n + 2``.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.functions.literals import literal_by_source
from weekwatch.models.leaf_masks import LeafMasks, Leaves
from weekwatch.models.vectors import (
    apply_per_source,
    as_lists,
    as_matrix,
    group_by_source_part,
    uniform_hash,
)
from weekwatch.operators.splitting import SplitSizes

TREE_SCHEMA = (
    "source string, tree int, sizes array<int>, features array<int>, cuts array<double>"
)

_TREES_PER_GROUP = 25
_EULER_GAMMA = 0.5772156649
_LEAF = -1


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 200
    sample_size: int = 256
    seed: int = 42

    @property
    def groves(self) -> int:
        return math.ceil(self.trees / _TREES_PER_GROUP)


class Forest(NamedTuple):
    """Arrays indexed by tree and node: sample count, split feature (-1 for none) and split threshold."""

    sizes: np.ndarray
    features: np.ndarray
    cuts: np.ndarray


def expected_depth(num_rows: np.ndarray | int) -> np.ndarray:
    """Return the average number of additional splits needed to isolate one of ``num_rows`` rows."""
    num_others = np.maximum(num_rows, 2) - 1
    return np.where(
        num_rows > 2,
        2 * (np.log(num_others) + _EULER_GAMMA) - 2 * num_others / (num_others + 1),
        num_rows == 2,
    )


def grow_trees(samples: np.ndarray, rng: np.random.Generator) -> Forest:
    """Fit one tree per sample, level by level across all trees. ``samples`` has shape (trees, rows, features)."""
    num_trees, sample_size, num_features = samples.shape
    max_depth = math.ceil(math.log2(sample_size))
    num_nodes = 2 ** (max_depth + 1) - 1
    sizes = np.zeros(num_trees * num_nodes, np.int32)
    features = np.full(num_trees * num_nodes, _LEAF, np.int32)
    thresholds = np.zeros(num_trees * num_nodes)

    rows = samples.reshape(-1, num_features)
    node_ids = np.repeat(np.arange(num_trees) * num_nodes, sample_size)
    for depth in range(max_depth + 1):
        order = np.argsort(node_ids, kind="stable")
        rows, node_ids = rows[order], node_ids[order]
        level_nodes, starts, counts = np.unique(
            node_ids, return_index=True, return_counts=True
        )
        sizes[level_nodes] = counts
        if depth == max_depth or not len(level_nodes):
            break
        low, high = np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts)
        split_feature = np.argmax((1 + rng.random(low.shape)) * (low < high), axis=1)
        low, high = (
            bound[np.arange(len(level_nodes)), split_feature] for bound in (low, high)
        )
        features[level_nodes] = np.where(low < high, split_feature, _LEAF)
        thresholds[level_nodes] = np.minimum(
            rng.uniform(low, high), np.nextafter(high, low)
        )

        is_internal = features[node_ids] != _LEAF
        rows = rows[is_internal]
        node_ids = node_ids[is_internal]
        node_ids = (
            node_ids
            + node_ids % num_nodes
            + 1
            + (
                rows[np.arange(len(node_ids)), features[node_ids]]
                > thresholds[node_ids]
            )
        )
    return Forest(
        *(
            values.reshape(num_trees, num_nodes)
            for values in (sizes, features, thresholds)
        )
    )


def extract_leaves(forest: Forest, num_features: int) -> Leaves:
    """Return each leaf's bounding box in feature space and its path length (depth plus expected remaining depth)."""
    trees, nodes = np.nonzero((forest.sizes > 0) & (forest.features == _LEAF))
    path_lengths = np.log2(nodes + 1).astype(int) + expected_depth(
        forest.sizes[trees, nodes]
    )
    lower = np.full((len(nodes), num_features), -np.inf)
    upper = np.full((len(nodes), num_features), np.inf)
    while len(active := np.flatnonzero(nodes)):
        parents, is_right = np.divmod(nodes[active] - 1, 2)
        bound_idx = (active, forest.features[trees[active], parents])
        thresholds = forest.cuts[trees[active], parents]
        lower[bound_idx] = np.maximum(
            lower[bound_idx], np.where(is_right, thresholds, -np.inf)
        )
        upper[bound_idx] = np.minimum(
            upper[bound_idx], np.where(is_right, np.inf, thresholds)
        )
        nodes[active] = parents
    return Leaves(trees, lower, upper, path_lengths)


def _sampling_rate(train_counts: Mapping[str, int], settings: ForestSettings) -> Column:
    """Return each source's sampling fraction per tree group, padded by ten standard deviations to avoid a shortfall."""
    required_rows = _TREES_PER_GROUP * settings.sample_size
    pool_size = required_rows + 10 * math.sqrt(required_rows) + 100
    return literal_by_source(
        {
            source: pool_size / max(num_rows, 1)
            for source, num_rows in train_counts.items()
        }
    )


def is_sample_candidate(
    train_counts: Mapping[str, int], settings: ForestSettings
) -> Column:
    """Return a filter excluding rows no tree can sample, given at least ``train_counts`` training rows per source."""
    hashes = (
        uniform_hash(settings.seed, str(group_id))
        for group_id in range(settings.groves)
    )
    return F.least(F.lit(1.0), *hashes) < _sampling_rate(train_counts, settings)


def grow_forests(
    vectors: DataFrame,
    sizes: Mapping[str, SplitSizes],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit forests on ``vectors`` (source, entity_key, split, z). Return one ``TREE_SCHEMA`` row per source and tree."""
    train_counts = {source: size.train for source, size in sizes.items()}

    def fit_tree_group(pool: pa.Table) -> pa.Table:
        source = pool["source"][0].as_py()
        group_id = pool["grove"][0].as_py()
        tree_ids = np.arange(settings.trees, dtype=np.int32)[
            group_id * _TREES_PER_GROUP :
        ][:_TREES_PER_GROUP]
        rng = np.random.default_rng([settings.seed, group_id])
        num_rows = train_counts[source]
        sample_indices = [
            rng.choice(num_rows, min(settings.sample_size, num_rows), replace=False)
            for _ in tree_ids
        ]
        # The pool is a uniform sample in random order, so mapping the distinct sampled indices to pool rows
        # is equivalent to each tree sampling independently from the full training set.
        pool_indices = np.unique(sample_indices, return_inverse=True)[1].reshape(
            len(tree_ids), -1
        )
        rows = as_matrix(
            pool.sort_by([("draw", "ascending"), ("entity_key", "ascending")])["z"]
        )
        tree_columns = map(as_lists, grow_trees(rows[pool_indices], rng))
        return pa.table(
            [[source] * len(tree_ids), tree_ids, *tree_columns],
            names=["source", "tree", *Forest._fields],
        )

    num_groups = settings.groves
    pools = (
        vectors.filter(
            (F.col("split") == "train") & is_sample_candidate(train_counts, settings)
        )
        .selectExpr(
            "source",
            "entity_key",
            "z",
            f"explode(sequence(0, {num_groups - 1})) AS grove",
        )
        .withColumn("draw", uniform_hash(settings.seed, "grove"))
        .filter(F.col("draw") < _sampling_rate(train_counts, settings))
    )
    return group_by_source_part(
        pools, "grove", dict.fromkeys(sizes, num_groups)
    ).applyInArrow(fit_tree_group, TREE_SCHEMA)


def load_forests(trees_df: DataFrame) -> dict[str, Forest]:
    """Collect a DataFrame of trees into one ``Forest`` per source for scoring."""
    table = trees_df.toArrow().sort_by("tree")
    by_source = {
        name: table.filter(pc.equal(table["source"], name))
        for name in pc.unique(table["source"]).to_pylist()
    }
    return {
        source: Forest(*(as_matrix(trees[name]) for name in Forest._fields))
        for source, trees in by_source.items()
    }


def with_isolation(
    vectors: DataFrame, forests: Mapping[str, Forest], only: Column | None = None
) -> DataFrame:
    """Add ``mean_path`` and the anomaly score ``iso_raw``, which ranges from -0.5 to 0.5 (higher is more anomalous).

    Both are null for rows that do not satisfy the ``only`` predicate.
    """
    # The masks are larger than the trees, so each task builds them lazily for the sources it processes.
    mask_cache: dict[str, LeafMasks] = {}

    def compute_mean_path_lengths(source: str, rows: np.ndarray) -> pa.Array:
        if source not in mask_cache:
            mask_cache[source] = LeafMasks(
                extract_leaves(forests[source], rows.shape[1])
            )
        return pa.array(mask_cache[source].totals(rows) / len(forests[source].sizes))

    mean_path = apply_per_source(compute_mean_path_lengths, "double", only)
    expected_depths = {
        source: float(expected_depth(forest.sizes[0, 0])) or 1.0
        for source, forest in forests.items()
    }
    iso_raw = (
        F.power(2.0, -F.col("mean_path") / literal_by_source(expected_depths)) - 0.5
    )
    return vectors.withColumn("mean_path", mean_path).withColumn("iso_raw", iso_raw)


def node_table(trees_df: DataFrame) -> DataFrame:
    """Explode the trees into one row per node. The ``feature``, ``cut`` and child columns are null for leaves."""
    return (
        trees_df.selectExpr(
            "source",
            "tree",
            "posexplode(arrays_zip(sizes, features, cuts)) AS (node, n)",
        )
        .filter("n.sizes > 0")
        .selectExpr(
            "source",
            "tree",
            "node",
            "length(bin(node + 1)) - 1 AS depth",
            "n.sizes AS size",
            f"nullif(n.features, {_LEAF}) AS feature",
            "nvl2(feature, n.cuts, NULL) AS cut",
            "nvl2(feature, 2 * node + 1, NULL) AS left_node",
            "left_node + 1 AS right_node",
        )
    )
