"""Ranking and previous/next value lookups that avoid sorting a whole table or hot key in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.functions.literals import typed_literal
from weekwatch.operators.joins import hot_keys
from weekwatch.storage.workspace import checkpoint


def rank_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with their rank in ``place``. Each task keeps only ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_all_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``place``, the 1-based global row number when sorted by ``order_by``.

    Rows are numbered within each partition of a range-partitioned sort. Adding a per-partition
    offset, the total size of the preceding partitions, makes the numbering global.
    """
    numbered = df.orderBy(*order_by).selectExpr(
        "*",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() % shiftleft(1L, 33) AS within",
    )
    numbered = checkpoint(numbered)
    sizes = dict(numbered.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=1,
    )
    row_number = F.get(
        typed_literal(list(offsets), "array<bigint>"), F.col("part")
    ) + F.col("within")
    return numbered.select(*df.columns, row_number.alias("place"))


def with_nearest_value(
    events: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    later: bool,
) -> DataFrame:
    """Add ``nearest`` to ``aggregate(events)``: the key's previous non-null ``value``, or the next one if ``later``.

    ``aggregate`` combines the events per key and timestamp. ``order_by`` must start with a timestamp
    column, and ``value`` must increase in that order. A regular key is shuffled once into a single window
    partition. A hot key is aggregated before any shuffle and bucketed by minute: its rows search their own
    minute first, then fall back to a window over one summary row per minute. This avoids sorting a service
    account's entire history in one task.
    """
    nearest_agg = F.min if later else F.max
    direction = F.desc if later else F.asc

    def find_nearest(
        column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return nearest_agg(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def add_nearest_by_key(df: DataFrame) -> DataFrame:
        return aggregate(df.repartition(*keys)).withColumn(
            "nearest", find_nearest(value, keys, order_by)
        )

    def add_nearest_by_minute(df: DataFrame) -> DataFrame:
        minute = F.expr(f"bigint({order_by[0]} - TIMESTAMP_NTZ '0001-01-01') div 60")
        minute_keys = [*keys, "minute"]
        summaries = df.groupBy(*keys, minute.alias("minute")).agg(
            nearest_agg(value).alias("mark")
        )
        fallbacks = summaries.select(
            *minute_keys, find_nearest(F.col("mark"), keys, ["minute"]).alias("carried")
        )
        bucketed = (
            aggregate(df)
            .withColumn("minute", minute)
            .withColumn("nearest", find_nearest(value, minute_keys, order_by))
        )
        joined = bucketed.join(fallbacks, minute_keys)
        return joined.withColumn("nearest", F.coalesce("nearest", "carried")).drop(
            "minute", "carried"
        )

    hot_df = hot_keys(events, keys)
    if hot_df is None:
        return add_nearest_by_key(events)
    regular_events, hot_key_events = (
        events.join(hot_df, list(keys), how) for how in ("left_anti", "left_semi")
    )
    return add_nearest_by_key(regular_events).unionByName(
        add_nearest_by_minute(hot_key_events)
    )
