"""Approximate aggregations in bounded memory, using Spark's mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.catalog import USER_WEEK_KEYS
from weekwatch.functions.literals import sql_list
from weekwatch.operators.profiles import feature_values
from weekwatch.session import for_each
from weekwatch.sources.events import with_user_week

FEATURE_PERCENTILES = (50, 90, 95, 99)


def approx_host_counts(
    auth_events: DataFrame, trailing_weeks: int = 4, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct source and destination hosts per user-week, and destinations over a trailing window.

    A HyperLogLog sketch has at most ``2 ** precision_bits`` registers; 13 bits give about 1% error, and small
    counts are practically exact. The trailing count merges the weekly sketches without rereading events.
    """

    def hll_sketch_sql(host_column: str) -> str:
        # Hash the host name first, because the sketch ignores empty strings.
        return f"hll_sketch_agg(nvl2({host_column}, xxhash64({host_column}), NULL), {precision_bits}) AS {host_column}s"

    window = (
        Window.partitionBy("user_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(7 - 7 * trailing_weeks, 0)
    )
    return (
        with_user_week(auth_events)
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            F.count("*").alias("auth_events"),
            F.expr(hll_sketch_sql("src_host")),
            F.expr(hll_sketch_sql("dst_host")),
        )
        .select(
            *USER_WEEK_KEYS,
            "auth_events",
            F.hll_sketch_estimate("src_hosts").alias("src_estimate"),
            F.hll_sketch_estimate("dst_hosts").alias("dst_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("dst_hosts").over(window)).alias(
                f"dst_estimate_{trailing_weeks}w"
            ),
        )
    )


def approx_feature_quantiles(
    stacked: DataFrame,
    percentiles: Sequence[int] = FEATURE_PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate the percentiles of every feature, with relative rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        feature_values(stacked)
        .groupBy("source", "feature")
        .agg(
            F.count("*").alias("profile_rows"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .selectExpr(
            "source",
            "feature",
            "explode(found) AS (percentile, estimate)",
            "profile_rows",
        )
        .select("source", "feature", "percentile", "profile_rows", "estimate")
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the values that make up at least ``min_support`` of the non-null values in each of ``columns``.

    A fixed-size frequent-items sketch finds candidates, and a second pass counts only those,
    so the long tail of rare values is never shuffled and no false positives are reported.
    """

    def find_frequent_items(column: str) -> list[str]:
        return (
            df.filter(F.isnotnull(column))
            .stat.freqItems([column], min_support / 2)
            .collect()[0][0]
        )

    candidates = {
        item
        for items in for_each(df.sparkSession, columns, find_frequent_items).values()
        for item in items
    }
    counts = (
        df.unpivot([], columns, "field", "name")
        .filter("name IS NOT NULL")
        .groupBy(
            "field",
            F.expr(f"IF(name IN {sql_list(sorted(candidates))}, name, NULL) AS name"),
        )
        .agg(F.count("*").alias("estimate"))
    )
    counts_with_totals = counts.withColumn(
        "total_rows", F.sum("estimate").over(Window.partitionBy("field"))
    )
    return counts_with_totals.filter(
        f"name IS NOT NULL AND estimate >= {min_support:.9f} * total_rows"
    )
