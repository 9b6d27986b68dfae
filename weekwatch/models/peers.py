"""Peer groups: k-means clustering of standardized user-weeks.

With heavy-tailed features, a single k-means run too often converges to a poor local optimum, and
Spark ML's k-means results depend on the partitioning. Instead, several tasks each sample a lightweight
coreset (Bachem, Lucic and Krause, 2018) by key hash and propose centers from multiple k-means++
restarts. The best proposal is then selected and refined on the full dataset, one aggregation per iteration.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.functions.literals import typed_literal
from weekwatch.models.vectors import apply_per_source, as_lists, as_matrix, uniform_hash

# Values are summed as integer multiples of this step so that the sums do not depend on row order.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class PeerSettings:
    """K-means settings. ``tolerance`` is the maximum distance between a final center and its cluster's mean."""

    groups: int = 8
    seed: int = 42
    proposals: int = 8
    starts_per_proposal: int = 3
    coreset_rows: int = 4_000
    tolerance: float = 0.05
    most_steps: int = 200


def nearest_centers(
    rows: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest center index and squared distance. Ties go to the lowest index."""
    sq_dists = sum(
        np.square(column - center[:, None])
        for column, center in zip(rows.T.copy(), centers.T, strict=True)
    )
    return sq_dists.argmin(axis=0), sq_dists.min(axis=0)


def _weighted_kmeans(
    rows: np.ndarray,
    weights: np.ndarray,
    settings: PeerSettings,
    random: np.random.Generator,
) -> tuple[float, np.ndarray]:
    centers = np.empty((0, rows.shape[1]))
    seeding_weights = weights
    while len(centers) < settings.groups and seeding_weights.any():
        centers = np.vstack(
            [
                centers,
                rows[
                    random.choice(len(rows), p=seeding_weights / seeding_weights.sum())
                ],
            ]
        )
        seeding_weights = weights * nearest_centers(rows, centers)[1]
    for _ in range(settings.most_steps):
        labels, sq_dists = nearest_centers(rows, centers)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        prev_centers = centers
        centers = member_weights @ rows / member_weights.sum(axis=1, keepdims=True)
        if (
            prev_centers.shape == centers.shape
            and np.abs(prev_centers - centers).max() < settings.tolerance / 50
        ):
            break
    return weights @ sq_dists, centers


def _propose_centers(vectors: DataFrame, settings: PeerSettings) -> list[np.ndarray]:
    def fit_coreset(coreset: pa.Table) -> pa.Table:
        coreset, proposal_id = (
            coreset.sort_by("entity_key"),
            coreset["proposal"][0].as_py(),
        )
        random = np.random.default_rng([settings.seed, proposal_id])
        fit = partial(
            _weighted_kmeans,
            as_matrix(coreset["z"]),
            1 / coreset["chance"].to_numpy(),
            settings,
            random,
        )
        _, centers = min(
            (fit() for _ in range(settings.starts_per_proposal)),
            key=lambda result: result[0],
        )
        return pa.table({"proposal": [proposal_id], "centers": [centers.tolist()]})

    # Standardized rows have zero mean, so a row's squared norm is its squared distance from the mean.
    with_norms = vectors.withColumn(
        "spread",
        F.expr(
            f"bigint(aggregate(z, 0D, (s, v) -> s + v * v) / {_QUANTIZATION_STEP!r}D)"
        ),
    )
    row_count, sq_norm_sum = with_norms.selectExpr(
        "greatest(count(*), 1)", "greatest(sum(spread), 1)"
    ).collect()[0]
    sample_prob = F.expr(
        f"least(1D, {settings.coreset_rows / 2}D * (1 / {row_count} + spread / {sq_norm_sum}))"
    )
    coresets = (
        with_norms.select("entity_key", "z", sample_prob.alias("chance"))
        .withColumn("proposal", F.expr(f"explode(sequence(1, {settings.proposals}))"))
        .filter(uniform_hash(settings.seed, "proposal") < F.col("chance"))
        .repartitionById(settings.proposals, "proposal")
    )
    proposals = coresets.groupBy("proposal").applyInArrow(
        fit_coreset, "proposal bigint, centers array<array<double>>"
    )
    return [np.array(centers) for _, centers in sorted(proposals.collect())]


def _group_totals(vectors: DataFrame, proposals: list[np.ndarray]) -> list[np.ndarray]:
    """Return the row count, sum of squared distances and vector sum for each cluster of each proposal."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch["z"])
            for proposal_id, centers in enumerate(proposals):
                labels, sq_dists = nearest_centers(rows, centers)
                quantized = np.rint(
                    np.column_stack([np.ones(len(rows)), sq_dists, rows])
                    / _QUANTIZATION_STEP
                ).astype(np.int64)
                sums = np.array(
                    [
                        quantized[labels == label].sum(axis=0)
                        for label in range(len(centers))
                    ]
                )
                yield pa.record_batch(
                    {"proposal": [proposal_id], "sums": as_lists(sums.reshape(1, -1))}
                )

    cell_sums = (
        vectors.select("z")
        .mapInArrow(compute_partial_sums, "proposal bigint, sums array<bigint>")
        .selectExpr("proposal", "posexplode(sums) AS (cell, units)")
        .groupBy("proposal", "cell")
        .sum("units")
    )
    totals = [np.zeros((len(centers), 2 + centers.shape[1])) for centers in proposals]
    for proposal_id, flat_index, quantized_sum in cell_sums.collect():
        totals[proposal_id].flat[flat_index] = quantized_sum * _QUANTIZATION_STEP
    return totals


def fit_centers(
    vectors: DataFrame, settings: PeerSettings = PeerSettings()
) -> tuple[np.ndarray, list[int]]:
    """Fit k-means to one source's ``vectors`` (entity_key, z) and return the centers and cluster sizes."""
    proposals = _propose_centers(vectors, settings)
    if not proposals:
        return np.empty((0, 0)), []
    for _ in range(settings.most_steps):
        scored_proposals = zip(
            proposals, _group_totals(vectors, proposals), strict=True
        )
        centers, totals = min(scored_proposals, key=lambda pair: pair[1][:, 1].sum())
        sizes = totals[:, :1]
        means = np.where(sizes > 0, totals[:, 2:] / np.maximum(sizes, 1), centers)
        if np.linalg.norm(means - centers, axis=1).max() <= settings.tolerance:
            return centers, sizes.ravel().astype(np.int64).tolist()
        proposals = [means]
    raise RuntimeError(
        f"The peer groups still move after {settings.most_steps} steps; raise most_steps or tolerance."
    )


def peer_groups(
    vectors: DataFrame, settings: PeerSettings = PeerSettings()
) -> DataFrame:
    """Cluster one source's rows, returning each with its peer group, center, group size and distance to the center."""
    centers, sizes = fit_centers(vectors, settings)

    def assign_clusters(_: str, rows: np.ndarray) -> pa.Array:
        labels, sq_dists = nearest_centers(rows, centers)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), np.sqrt(sq_dists)], ["peer_group", "distance"]
        )

    peer_group = F.col("nearest.peer_group")
    return vectors.withColumn(
        "nearest", apply_per_source(assign_clusters, "peer_group int, distance double")
    ).select(
        "entity_key",
        "z",
        peer_group,
        F.get(
            typed_literal(centers.tolist(), "array<array<double>>"), peer_group
        ).alias("center"),
        F.get(typed_literal(sizes, "array<bigint>"), peer_group).alias("group_size"),
        "nearest.distance",
    )
