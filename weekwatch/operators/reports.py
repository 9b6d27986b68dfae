"""Analyst-facing reports for a run. Each stays small regardless of log volume."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import FEATURES, SOURCES, get_source_for_log
from weekwatch.functions.literals import literal_by_source
from weekwatch.operators.fusion import fused_sources
from weekwatch.operators.ordering import rank_top_n
from weekwatch.operators.splitting import SplitSizes
from weekwatch.session import small_table, union_all

BINS = 50

# Values within this many bin widths below an edge count as on it, so floating-point error cannot change their bin.
_EDGE_TOLERANCE = 1e-9


def _most_anomalous(decisions: DataFrame, count: int) -> DataFrame:
    return rank_top_n(
        decisions,
        [F.desc("fused_flag"), F.desc("composite_score"), "entity_key"],
        count,
    )


def top_anomalies(decisions: DataFrame, count: int = 20) -> DataFrame:
    """Return the top-ranked decisions: flagged ones first, then by descending composite score."""
    score_columns = [
        f"{source}_{score}"
        for score in ("ae_err", "iso")
        for source in fused_sources(decisions)
    ]
    return _most_anomalous(decisions, count).select(
        "place", "entity_key", "fused_flag", *score_columns, "composite_score"
    )


def top_tagged_anomalies(explained: DataFrame, count: int = 30) -> DataFrame:
    """Return the top-ranked explained decisions with their tags."""
    score_columns = [
        f"{source}_{score}"
        for source in fused_sources(explained)
        for score in ("iso", "ae_err")
    ]
    return _most_anomalous(explained, count).select(
        "place", "entity_key", "fused_flag", "tags", *score_columns
    )


def tag_frequency(explained: DataFrame) -> DataFrame:
    """Count flagged user-weeks per tag."""
    tags = explained.filter("fused_flag = 1").select(F.explode("tags").alias("tag"))
    return tags.groupBy("tag").agg(F.count("*").alias("user_weeks"))


def top_tags(explained: DataFrame, count: int = 20) -> DataFrame:
    """Return the most frequent tags among flagged user-weeks, with their rank in ``place``."""
    return rank_top_n(tag_frequency(explained), [F.desc("user_weeks"), "tag"], count)


def anomaly_rate(decisions: DataFrame) -> DataFrame:
    """Compute the fraction of flagged decisions, overall and by number of voting sources."""
    scopes = {"all": "true"} | {
        str(source_count): f"models_present = {source_count}"
        for source_count in range(1, len(SOURCES) + 1)
    }
    counts_sql = ", ".join(
        f"struct('{scope}' AS scope, count_if({condition}) AS decisions, count_if({condition} AND fused_flag = 1) AS flagged)"
        for scope, condition in scopes.items()
    )
    scope_counts = decisions.selectExpr(f"array({counts_sql}) AS scopes").selectExpr(
        "inline(scopes)"
    )
    return scope_counts.withColumn("anomaly_rate", F.try_divide("flagged", "decisions"))


def _histogram_axes(scores: DataFrame, bins: int) -> DataFrame:
    """Compute each metric's histogram range and bin width per source."""

    def axis_sql(metric: str) -> str:
        margin = f"IF(min({metric}) = max({metric}), 0.5D, 0D)"
        start = f"min({metric}) - {margin}"
        end = f"max({metric}) + {margin}"
        return f"struct({start} AS start, {end} AS end, ({end} - ({start})) / {bins} AS width) AS {metric}_axis"

    return scores.groupBy("source").agg(
        F.expr(axis_sql("ae_err")), F.expr(axis_sql("iso"))
    )


def score_density_grid(scores: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute a 2D histogram of reconstruction error against isolation forest score per source."""

    def bin_index_sql(metric: str) -> str:
        offset_in_bins = f"({metric} - {metric}_axis.start) / {metric}_axis.width"
        return f"int(least(floor({offset_in_bins} + {_EDGE_TOLERANCE}D), {bins - 1}))"

    return (
        scores.join(F.broadcast(_histogram_axes(scores, bins)), "source")
        .groupBy(
            "source",
            F.expr(f"{bin_index_sql('ae_err')} AS err_bin"),
            F.expr(f"{bin_index_sql('iso')} AS iso_bin"),
        )
        .agg(F.count("*").alias("row_count"), F.sum("ae_flag").alias("flagged"))
    )


def score_histograms(
    scores: DataFrame, thresholds: Mapping[str, float], bins: int = BINS
) -> DataFrame:
    """Compute equal-width histograms of each source's errors and isolation forest scores, including empty bins."""
    bin_counts = (
        score_density_grid(scores, bins)
        .selectExpr(
            "source",
            "stack(2, 'ae_err', err_bin, 'iso', iso_bin) AS (metric, bin)",
            "row_count",
        )
        .groupBy("source", "metric", "bin")
        .agg(F.sum("row_count").alias("row_count"))
    )
    all_bins = (
        _histogram_axes(scores, bins)
        .selectExpr(
            "source",
            "stack(2, 'ae_err', ae_err_axis, 'iso', iso_axis) AS (metric, axis)",
        )
        .withColumn("bin", F.expr(f"explode(sequence(0, {bins - 1}))"))
    )
    return all_bins.join(
        F.broadcast(bin_counts), ["source", "metric", "bin"], "left"
    ).select(
        "source",
        "metric",
        "bin",
        F.expr("axis.start + bin * axis.width AS lo"),
        F.expr(
            f"IF(bin = {bins - 1}, axis.end, axis.start + (bin + 1) * axis.width) AS hi"
        ),
        F.expr("coalesce(row_count, 0) AS row_count"),
        F.when(F.expr("metric = 'ae_err'"), literal_by_source(thresholds)).alias(
            "threshold"
        ),
    )


def log_sizes(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``log_name`` and ``log_rows`` for each log. Counts include unusable and duplicate rows."""
    return union_all(
        log_df.selectExpr(f"'{name}' AS log_name", "count(*) AS log_rows")
        for name, log_df in logs.items()
    )


def run_summary(
    log_rows: DataFrame,
    sizes: Mapping[str, SplitSizes],
    thresholds: Mapping[str, float],
) -> DataFrame:
    """Summarize a run: one row per log in ``log_rows``, with its source's split sizes and threshold."""
    source_stats = small_table(
        log_rows.sparkSession,
        [
            (
                name,
                sum(split_sizes),
                len(FEATURES[name]),
                *split_sizes,
                thresholds.get(name),
            )
            for name, split_sizes in sizes.items()
        ],
        "source string, profile_rows bigint, feature_count int, "
        "train_rows bigint, validation_rows bigint, test_rows bigint, threshold double",
    )
    when_clauses = " ".join(
        f"WHEN '{log}' THEN '{get_source_for_log(log)}'"
        for log in ("logon", "file", "device")
    )
    return (
        log_rows.withColumn(
            "source", F.expr(f"CASE log_name {when_clauses} ELSE log_name END")
        )
        .join(F.broadcast(source_stats), "source", "left")
        .select("log_name", "source", "log_rows", *source_stats.columns[1:])
    )


def source_overlap(splits: DataFrame) -> DataFrame:
    """Count user-weeks for each combination of sources, both overall and within the test splits.

    ``splits`` must have ``source``, ``entity_key``, ``split`` and ``aligned_split``.
    """
    basis_filters = {
        "profile": "true",
        "test": "split = 'test'",
        "aligned_test": "aligned_split = 'test'",
    }
    source_bit = f"CASE source {' '.join(f'WHEN {source!r} THEN {1 << i}' for i, source in enumerate(SOURCES))} END"
    source_masks = splits.groupBy("entity_key").agg(
        *(
            F.expr(f"bit_or(IF({condition}, {source_bit}, 0)) AS {basis}")
            for basis, condition in basis_filters.items()
        )
    )
    counts_sql = ", ".join(
        f"""struct('{basis}' AS basis, {mask} AS pattern,
                   count_if({basis} = {mask}) AS user_weeks, count_if({basis} > 0) AS total)"""
        for basis, mask in product(basis_filters, range(1, 1 << len(SOURCES)))
    )
    return (
        source_masks.selectExpr(f"array({counts_sql}) AS cells")
        .selectExpr("inline(cells)")
        .selectExpr(
            "basis",
            *(
                f"pattern & {1 << i} != 0 AS in_{source}"
                for i, source in enumerate(SOURCES)
            ),
            "user_weeks",
            "try_divide(user_weeks, total) AS share",
        )
    )
