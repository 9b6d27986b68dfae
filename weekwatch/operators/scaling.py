"""Feature standardization: subtract the mean and divide by the population standard deviation."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weekwatch.catalog import FEATURES
from weekwatch.functions.literals import expr_by_source
from weekwatch.operators.profiles import feature_values
from weekwatch.session import small_table


@dataclass(frozen=True)
class Scaling:
    """One source's fitted statistics, in feature order. A constant feature has standard deviation 0."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]


def _mean_and_deviation(stats: Row) -> tuple[float, float]:
    if stats.least == stats.greatest:
        return stats.least, 0.0
    mean = (Fraction(stats.wholes) + Fraction(stats.rests or 0)) / stats.rows
    variance = (
        Fraction(stats.whole_squares or 0) + Fraction(stats.square_rests or 0)
    ) / stats.rows - mean**2
    return float(mean), math.sqrt(variance) if variance > 0 else stats.float_deviation


def fit_scaling(stacked: DataFrame) -> dict[str, Scaling]:
    """Fit scaling statistics for each source in the stacked profiles, using a single aggregation.

    Floating-point sums depend on row order, which would make every score nondeterministic. Integer
    and fractional parts are therefore summed as separate decimals, since no single decimal type can
    hold both. Floating point is only a fallback for squares that still overflow.
    """
    value_parts = feature_values(stacked).selectExpr(
        "*",
        "CAST(floor(value) AS decimal(19, 0)) AS whole",
        "nullif(value - floor(value), 0) AS rest",
    )
    feature_stats = value_parts.groupBy("feature").agg(
        F.expr("count(*) AS rows"),
        F.expr("min(value) AS least"),
        F.expr("max(value) AS greatest"),
        F.expr("sum(whole) AS wholes"),
        F.expr("sum(CAST(rest AS decimal(28, 18))) AS rests"),
        F.expr("try_sum(whole * whole) AS whole_squares"),
        F.expr(
            "sum(CAST(rest * (2 * value - rest) AS decimal(38, 18))) AS square_rests"
        ),
        F.expr("stddev_pop(value) AS float_deviation"),
    )
    fitted_stats = {
        row.feature: _mean_and_deviation(row) for row in feature_stats.collect()
    }
    return {
        source: Scaling(*zip(*(fitted_stats[name] for name in names), strict=True))
        for source, names in FEATURES.items()
        if names[0] in fitted_stats
    }


def standardize_features(scalings: Mapping[str, Scaling]) -> Column:
    """Return a stacked row's z-score vector ``z``. Features that were constant when fitted are only centered."""

    def z_scores_sql(source: str, scaling: Scaling) -> str:
        stats = zip(FEATURES[source], scaling.means, scaling.deviations, strict=True)
        return f"array({', '.join(f'({name} - {mean!r}D) / {std or 1.0!r}D' for name, mean, std in stats)})"

    return expr_by_source(
        {source: z_scores_sql(source, scaling) for source, scaling in scalings.items()}
    ).cast("array<double>")


def scaling_table(spark: SparkSession, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Return the fitted statistics as a DataFrame with one row per source and feature."""
    rows = [
        (source, *stats)
        for source, scaling in scalings.items()
        for stats in zip(
            FEATURES[source], scaling.means, scaling.deviations, strict=True
        )
    ]
    return small_table(
        spark, rows, "source string, feature string, mean double, deviation double"
    )
