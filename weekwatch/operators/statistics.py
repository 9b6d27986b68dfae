"""Feature statistics: weekly drift, robust scaling and per-user baselines."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import ALL_FEATURES, FEATURES, USER_WEEK_KEYS
from weekwatch.functions.literals import typed_literal
from weekwatch.operators.percentiles import exact_percentiles
from weekwatch.operators.profiles import feature_values
from weekwatch.operators.scaling import Scaling, scaling_table
from weekwatch.session import small_table
from weekwatch.storage.workspace import materialize

# Widens the clipping interval slightly so that floating-point error cannot exclude a boundary value.
_CLIP_MARGIN = 1e-9


def weekly_feature_drift(
    profiles_df: DataFrame, scalings: Mapping[str, Scaling]
) -> DataFrame:
    """Compute each feature's weekly mean, exact median and mean ``shift`` in fitted standard deviations."""
    group_keys = ["source", "feature", "week_start"]
    values_df = feature_values(profiles_df, ["week_start"])
    max_group_size = (
        profiles_df.groupBy("source", "week_start")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .collect()[0][0]
    )
    medians_df = exact_percentiles(values_df, group_keys, "value", [50], max_group_size)
    means_df = values_df.groupBy(*group_keys).agg(F.avg("value").alias("week_mean"))
    return (
        medians_df.join(means_df, group_keys)
        .join(
            F.broadcast(scaling_table(profiles_df.sparkSession, scalings)),
            ["source", "feature"],
        )
        .selectExpr(
            *group_keys,
            "row_count AS user_weeks",
            "week_mean",
            "value AS week_median",
            "mean AS overall_mean",
            "deviation AS overall_std",
            "coalesce(try_divide(week_mean - mean, deviation), 0) AS shift",
        )
    )


class _ClippedStats(NamedTuple):
    """Summary statistics of a feature's values within the clipping interval."""

    rows: int
    mean: float
    std: float
    least: float
    greatest: float


def _compute_interval_stats(
    counts_df: DataFrame, intervals: Mapping[str, tuple[float, float, float]]
) -> dict[str, _ClippedStats]:
    """Compute statistics of each feature's values within its interval, given as (low, high, center).

    Moments are computed around the center to avoid catastrophic cancellation in the variance.
    """
    interval = F.try_element_at(
        typed_literal(intervals, "map<string,array<double>>"), "feature"
    )
    first_moment, second_moment = (
        f"sum(count * power(value - own[2], {power})) / sum(count)" for power in (1, 2)
    )
    stats_df = (
        counts_df.withColumn("own", interval)
        .filter("value BETWEEN own[0] AND own[1]")
        .groupBy("feature")
        .agg(
            F.expr("sum(count)"),
            F.expr(
                f"IF(min(value) = max(value), min(value), max(own[2]) + {first_moment})"
            ),
            F.expr(
                f"IF(min(value) = max(value), 0, sqrt(greatest({second_moment} - power({first_moment}, 2), 0)))"
            ),
            F.expr("min(value)"),
            F.expr("max(value)"),
        )
    )
    return {feature: _ClippedStats(*stats) for feature, *stats in stats_df.collect()}


def clipped_feature_statistics(
    profiles_df: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each feature's mean and standard deviation before and after iterative sigma clipping.

    Rows are first aggregated into value counts. A feature's retained values always form an interval,
    so each iteration is one aggregation over those counts for all features that have not converged.
    """
    counts_df = materialize(
        feature_values(profiles_df).groupBy("feature", "value").count(),
        "feature-values",
    )
    initial = _compute_interval_stats(
        counts_df, dict.fromkeys(ALL_FEATURES, (-math.inf, math.inf, 0.0))
    )
    unclipped = _compute_interval_stats(
        counts_df,
        {
            feature: (stats.least, stats.greatest, stats.mean)
            for feature, stats in initial.items()
        },
    )

    clipped, iterations = dict(unclipped), Counter()
    for _ in range(max_iterations):
        narrowed_intervals = {}
        for feature, stats in clipped.items():
            half_width = num_stddevs * stats.std + _CLIP_MARGIN
            low = max(stats.least, stats.mean - half_width)
            high = min(stats.greatest, stats.mean + half_width)
            if (low, high) != (stats.least, stats.greatest):
                narrowed_intervals[feature] = low, high, stats.mean
        if not narrowed_intervals:
            break
        clipped |= _compute_interval_stats(counts_df, narrowed_intervals)
        iterations.update(narrowed_intervals.keys())

    rows = [
        (
            source,
            feature,
            *unclipped[feature][:3],
            iterations[feature],
            *clipped[feature][:3],
        )
        for source, features in FEATURES.items()
        for feature in features
        if feature in unclipped
    ]
    return small_table(
        profiles_df.sparkSession,
        rows,
        "source string, feature string, profile_rows bigint, plain_mean double, plain_std double, "
        "rounds int, kept_rows bigint, clipped_mean double, clipped_std double",
    )


def own_history_deviation(
    profile_df: DataFrame,
    features: Sequence[str],
    lookback_weeks: int = 8,
    min_weeks: int = 4,
) -> DataFrame:
    """Compute each feature's z-score against the same user's rows in the preceding ``lookback_weeks`` weeks.

    Each window partition holds one row per week for one user, so its size is bounded by the number of weeks.
    """
    frame = f"RANGE BETWEEN {7 * lookback_weeks} PRECEDING AND 7 PRECEDING"
    window = f"OVER (PARTITION BY user_name ORDER BY unix_date(week_start) {frame})"
    comparisons = ", ".join(
        f"""struct('{name}' AS feature, {name} AS observed, avg({name}) {window} AS history_mean,
                   stddev_pop({name}) {window} AS history_std)"""
        for name in features
    )
    return (
        profile_df.selectExpr(
            *USER_WEEK_KEYS,
            f"int(count(*) {window}) AS history_weeks",
            f"array({comparisons}) AS each",
        )
        .filter(F.col("history_weeks") >= min_weeks)
        .selectExpr(*USER_WEEK_KEYS, "history_weeks", "inline(each)")
        .selectExpr(
            *USER_WEEK_KEYS,
            "feature",
            "observed",
            "history_weeks",
            "history_mean",
            "history_std",
            "try_divide(observed - history_mean, history_std) AS deviation",
        )
    )
