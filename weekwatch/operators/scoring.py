"""Compute thresholds, flags and scaled scores from a detector's raw scores.

These functions take *raw scores* from any detector: ``source``, ``entity_key``, ``split``, an error
``ae_err`` and a secondary score ``iso_raw``, both higher for more anomalous rows. Thresholds are
fitted on the validation rows and applied to the test rows. Broadcast tables have one row per
source and percentile.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.functions.literals import literal_by_source
from weekwatch.operators.percentiles import exact_percentiles
from weekwatch.operators.splitting import MIN_ROWS, TooFewRowsError
from weekwatch.session import concurrently

ALERT_PERCENTILE = 95
SWEEP_PERCENTILES = (80, 90, 95, 98, 99)

# Added to the isolation forest score range to avoid division by zero, so constant scores scale to 0.
_RANGE_EPSILON = 1e-9


class Calibration(NamedTuple):
    """Per-source alert thresholds and ranges of the test rows' raw isolation forest scores."""

    thresholds: Mapping[str, float]
    iso_lows: Mapping[str, float]
    iso_highs: Mapping[str, float]


def baseline_scores(vectors: DataFrame) -> DataFrame:
    """Add ``mean_square`` and ``max_abs``, which measure the distance of ``z`` from the mean without training."""
    return vectors.selectExpr(
        "*",
        "aggregate(z, 0D, (total, value) -> total + value * value) / size(z) AS mean_square",
        "greatest(abs(array_min(z)), abs(array_max(z))) AS max_abs",
    )


def _filter_validation_rows(scores: DataFrame) -> DataFrame:
    return scores.filter("split = 'validation'")


def error_thresholds(
    scores: DataFrame,
    percentiles: Sequence[float] = (ALERT_PERCENTILE,),
    by: Sequence[str] = ("source",),
    most_validation_rows: int | None = None,
) -> DataFrame:
    """Compute exact validation error percentiles, with columns ``by``, percentile, validation_rows, threshold.

    ``most_validation_rows`` is an upper bound per group. If omitted, the validation rows are counted first.
    """
    validation_scores = _filter_validation_rows(scores)
    if most_validation_rows is None:
        most_validation_rows = validation_scores.count()
    thresholds = exact_percentiles(
        validation_scores, by, "ae_err", percentiles, most_validation_rows
    )
    return thresholds.withColumnsRenamed(
        {"row_count": "validation_rows", "value": "threshold"}
    )


def thresholds_by_source(
    scores: DataFrame,
    percentile: float = ALERT_PERCENTILE,
    most_validation_rows: int | None = None,
) -> dict[str, float]:
    """Return the exact threshold for each source that has validation rows."""
    thresholds = error_thresholds(
        scores, [percentile], most_validation_rows=most_validation_rows
    )
    return dict(thresholds.select("source", "threshold").collect())


def approx_error_thresholds(
    scores: DataFrame, percentile: float = ALERT_PERCENTILE, accuracy: int = 10_000
) -> DataFrame:
    """Estimate thresholds in one pass over the validation rows, with relative rank error at most ``1 / accuracy``."""
    estimate = F.percentile_approx("ae_err", percentile / 100, accuracy)
    return (
        _filter_validation_rows(scores)
        .groupBy("source")
        .agg(F.count("*").alias("validation_rows"), estimate.alias("threshold"))
    )


def calibrate(
    scores: DataFrame,
    percentile: float = ALERT_PERCENTILE,
    most_validation_rows: int | None = None,
) -> Calibration:
    """Compute the per-source thresholds and score ranges used by ``flag_scores``."""
    iso_ranges = (
        scores.filter("split = 'test'")
        .groupBy("source")
        .agg(F.min("iso_raw"), F.max("iso_raw"))
    )
    iso_ranges, thresholds = concurrently(
        scores.sparkSession,
        iso_ranges.collect,
        lambda: thresholds_by_source(scores, percentile, most_validation_rows),
    )
    lows = {source: low for source, low, _ in iso_ranges}
    highs = {source: high for source, _, high in iso_ranges}
    if missing_sources := sorted(lows.keys() - thresholds.keys()):
        raise TooFewRowsError(
            f"No validation rows for {', '.join(missing_sources)}: a source needs {MIN_ROWS} profile rows."
        )
    return Calibration(thresholds, lows, highs)


def with_flag(scores: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Add ``threshold`` and ``ae_flag``, which is 1 where the error is strictly above the threshold."""
    with_threshold = scores.withColumn("threshold", literal_by_source(thresholds))
    return with_threshold.withColumn("ae_flag", F.expr("int(ae_err > threshold)"))


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` from ``[low, high]`` to the half-open interval [0, 1)."""
    return (value - low) / (high - low + _RANGE_EPSILON)


def flag_scores(scores: DataFrame, calibration: Calibration) -> DataFrame:
    """Build the score table for the test rows: source, entity_key, ae_flag, iso, ae_err."""
    iso = min_max_scale(
        F.col("iso_raw"),
        literal_by_source(calibration.iso_lows),
        literal_by_source(calibration.iso_highs),
    )
    test_scores = with_flag(scores.filter("split = 'test'"), calibration.thresholds)
    return test_scores.select(
        "source", "entity_key", "ae_flag", iso.alias("iso"), "ae_err"
    )


def threshold_sweep(
    scores: DataFrame,
    percentiles: Sequence[int] = SWEEP_PERCENTILES,
    most_validation_rows: int | None = None,
) -> DataFrame:
    """Count the test rows and users that each source would flag at each percentile."""
    thresholds = error_thresholds(
        scores, percentiles, most_validation_rows=most_validation_rows
    )
    flagged_user = F.expr(
        r"IF(ae_err > threshold, regexp_replace(entity_key, r'\|[^|]*\z', ''), NULL)"
    )
    user_counts = (
        scores.filter("split = 'test'")
        .join(F.broadcast(thresholds), "source")
        .groupBy(
            "source", "percentile", "threshold", flagged_user.alias("flagged_user")
        )
        .count()
    )
    return (
        user_counts.groupBy(
            "source", F.expr("int(percentile) AS percentile"), "threshold"
        )
        .agg(
            F.expr("sum(count) AS test_rows"),
            F.expr("sum(IF(flagged_user IS NULL, 0, count)) AS flagged"),
            F.expr("count(flagged_user) AS flagged_users"),
        )
        .withColumn("flag_rate", F.expr("flagged / test_rows"))
    )
