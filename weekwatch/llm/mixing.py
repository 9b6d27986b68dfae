"""Interleave sources to match target weights, using Pfair scheduling (Baruah et al., 1996) on the DataFrame API.

Each source is randomly ordered and split into blocks. For a source with weight w, block k is released at slot
floor(k / w) and due before slot ceil((k + 1) / w). Each slot takes the released block with the earliest deadline,
so every source is always less than one block from its target. The schedule's period is the weights' common
denominator, so only one period is computed and rows are joined to it to get their slots.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from weekwatch.functions.literals import typed_literal
from weekwatch.llm.frames import nest_columns, stored, unnest_columns
from weekwatch.llm.schedule import SHARE_TYPE, block_window, div, schedule_first_slots
from weekwatch.operators.joins import (
    hashable_columns,
    hot_keys_from_counts,
    skew_safe_join,
)
from weekwatch.operators.ordering import rank_all_rows

LANE_ROWS = 4096
BROADCAST_LANES = 2_000_000
RARE_ONE_IN = 4096
WEIGHT_DIGITS = 26


@dataclass(frozen=True)
class Mixture:
    """Relative target ``weights`` by source. Unlisted and null sources form a single group with weight ``others``."""

    weights: Mapping[str, float]
    others: float = 0

    def __post_init__(self) -> None:
        if (
            min([*self.weights.values(), self.others]) < 0
            or sum(self.shares()) >= 10**WEIGHT_DIGITS
        ):
            raise ValueError(
                f"Weights must not be negative, nor span more than {WEIGHT_DIGITS} digits."
            )

    def shares(self) -> list[int]:
        """Return slots per period as the smallest integers exactly proportional to the weights, ``others`` last."""
        weights = [
            Fraction(str(weight)) for weight in (*self.weights.values(), self.others)
        ]
        total = sum(weights) or 1
        period = math.lcm(*((weight / total).denominator for weight in weights))
        return [int(weight / total * period) for weight in weights]


def capped_mixture(
    docs: DataFrame, cap: float = 2.0, source_col: str = "source"
) -> DataFrame:
    """Return each ``source`` (including null) with its row count as ``weight``, capped at ``cap`` times the mean."""
    counts = stored(
        docs.groupBy(F.col(source_col).cast("string").alias("source")).count(),
        "source-sizes",
    )
    max_weight = math.ceil(cap * (counts.agg(F.avg("count")).first()[0] or 0))
    return counts.select("source", F.least("count", F.lit(max_weight)).alias("weight"))


def _key(source: Column) -> Column:
    """Build a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias(
        "key"
    )


def _listed_streams(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Build one stream per listed source, plus a final catch-all stream with a null key."""
    shares = F.posexplode(
        typed_literal(mixture.shares(), f"array<{SHARE_TYPE}>")
    ).alias("stream", "share")
    source = F.get(
        typed_literal(list(mixture.weights), "array<string>"), F.col("stream")
    )
    streams = spark.range(1).select(shares)
    return streams.withColumns(
        {"key": F.when(source.isNotNull(), _key(source)), "alone": F.col("stream")}
    )


def _weight_table_streams(weights: DataFrame) -> DataFrame:
    """Build one stream per source. Rare sources get a null ``alone`` and are scheduled in equal-weight cohorts."""
    total = weights.agg(F.sum("weight")).first()[0] or 0
    is_rare = F.col("weight") < -(-total // RARE_ONE_IN)
    stream = F.col("place") - 1
    ranked = rank_all_rows(
        weights,
        [
            F.when(is_rare, F.col("weight")).asc_nulls_first(),
            F.asc_nulls_last("source"),
        ],
    )
    share = F.col("weight").cast(SHARE_TYPE).alias("share")
    return ranked.select(
        stream.alias("stream"),
        share,
        _key(F.col("source")),
        F.when(~is_rare, stream).alias("alone"),
    )


def _assign_streams(
    rows: DataFrame, mixture: Mixture | DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with their ``stream``, its ``share`` (null if unweighted) and ``size``, plus the stream table."""
    if isinstance(mixture, Mixture):
        streams = _listed_streams(rows.sparkSession, mixture)
        default_stream = len(mixture.weights)
    elif dict(mixture.dtypes)["weight"] in ("int", "bigint"):
        streams = _weight_table_streams(mixture)
        default_stream = -1
    else:
        raise ValueError("A table of weights takes whole numbers.")
    sources = (
        rows.groupBy("key").count().join(streams.select("key", "stream"), "key", "left")
    )
    sources = stored(sources.fillna({"stream": default_stream}), "sources")
    sizes = sources.groupBy("stream").agg(F.sum("count").alias("size"))
    streams = stored(
        streams.filter("share > 0")
        .drop("key")
        .join(sizes, "stream", "full")
        .fillna(0, "size"),
        "streams",
    )
    stream_lookup = stored(
        skew_safe_join(sources, streams, ["stream"]).drop("count", "alone"),
        "source-streams",
    )
    return skew_safe_join(rows, stream_lookup, ["key"]).drop("key"), streams


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")


def _ranked_from_start(rows: DataFrame, keys: list[str]) -> DataFrame:
    local_rank = F.row_number().over(Window.partitionBy(*keys).orderBy("draw")) - 1
    return rows.select(
        "row", "stream", "share", (F.col("start") + local_rank).alias("rank")
    )


def _rank_skewed_buckets(skewed_rows: DataFrame) -> DataFrame:
    """Rank rows in buckets skewed by duplicates. Duplicates are interchangeable, so they can be split arbitrarily."""
    keys = ["stream", "lane", "draw", "part"]
    # Duplicates differ only by position. Materialize the position-based salt to keep it stable across task retries.
    rows = stored(
        skewed_rows.withColumn(
            "part", div(F.monotonically_increasing_id(), F.lit(LANE_ROWS))
        ),
        "copies",
    )
    start = F.col("start") + _preceding_row_count(
        Window.partitionBy("stream", "lane").orderBy("draw", "part")
    )
    offsets = rows.groupBy(*keys, "start").count().select(*keys, start.alias("start"))
    return _ranked_from_start(rows.drop("start").join(offsets, keys), keys)


def _rank_within_streams(rows: DataFrame, streams: DataFrame) -> DataFrame:
    """Compute ``rank`` within each stream by ``draw``, using hash buckets (``lane``) to scale to any stream size."""
    keys = ["stream", "lane"]
    num_buckets = div(F.col("size") + LANE_ROWS - 1, F.lit(LANE_ROWS))
    rows = rows.withColumn(
        "lane", F.shiftright((F.shiftright("draw", 32) + 2**31) * num_buckets, 32)
    )
    start = _preceding_row_count(Window.partitionBy("stream").orderBy("lane")).alias(
        "start"
    )
    is_skewed = (F.col("count") > 2 * LANE_ROWS).alias("crowded")
    offsets = stored(
        rows.groupBy(*keys).count().select(*keys, start, is_skewed), "lanes"
    )
    can_broadcast = (streams.agg(F.sum(num_buckets)).first()[0] or 0) <= BROADCAST_LANES
    joined = (
        rows.join(F.broadcast(offsets), keys)
        if can_broadcast
        else skew_safe_join(rows, offsets, keys)
    )
    ranked = _ranked_from_start(joined.filter("NOT crowded"), keys)
    return (
        ranked
        if offsets.filter("crowded").isEmpty()
        else ranked.union(_rank_skewed_buckets(joined.filter("crowded")))
    )


def _build_period_schedule(
    streams: DataFrame, period: int, block_rows: int
) -> DataFrame:
    """Compute the slot ``offset`` within the period for each ``stream`` and ``turn``.

    The schedule stops early once every row has a slot and at least one stream is exhausted.
    """

    def deadline(rank: Column) -> Column:
        return block_window(div(rank, F.lit(block_rows)), period)["deadline"]

    size = F.col("size")
    num_slots = streams.agg(
        F.greatest(F.max(F.when(size > 0, deadline(size - 1))), F.min(deadline(size)))
    ).first()[0]
    cohorts = streams.groupBy("alone", "share").agg(
        F.min("stream").alias("cohort"), F.count("*").alias("members")
    )
    return schedule_first_slots(
        stored(cohorts.drop("alone"), "cohorts"), period, min(period, num_slots or 0)
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture | DataFrame,
    block_rows: int = 1,
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add schedule columns to every row of ``docs``, replacing any columns with the same names.

    ``block`` is the block index within the source; ``release``, ``deadline`` and ``slot`` refer to that block.
    Rows flagged ``selected`` form the longest mixture possible without repeating a row, and their ``position`` is
    contiguous from 0. Deadline ties go to the source listed first. A source with weight 0 gets no slots, and a
    weighted source with no rows ends the mixture at its first slot. Null texts, long texts and duplicate rows are
    treated like any other row, and the result is independent of input partitioning.

    ``mixture`` may be a DataFrame of any size with an integer ``weight`` per ``source``. Its sources are ordered by
    name, except that those below ``1 / RARE_ONE_IN`` of the total weight come last, ordered by weight and name.
    Weights are never rounded, so the cost scales with the period or the last row's slot, whichever is smaller.
    """
    row_hash = F.xxhash64(F.lit(seed), *hashable_columns(docs))
    rows, streams = _assign_streams(
        nest_columns(docs, key=_key(F.col(source_col)), draw=row_hash), mixture
    )
    share = F.col("share")
    weighted = streams.filter("share IS NOT NULL")
    period = int(weighted.agg(F.sum(share)).first()[0] or 0)
    schedule = stored(_build_period_schedule(weighted, period, block_rows), "period")

    def find_hot_keys(_: DataFrame, keys: Sequence[str]) -> DataFrame | None:
        return hot_keys_from_counts(
            schedule.join(
                weighted.select("stream", div(F.col("size"), share).alias("count")),
                "stream",
            ),
            keys,
        )

    def assign_slots(ranked: DataFrame) -> DataFrame:
        block = div(F.col("rank"), F.lit(block_rows))
        blocks = ranked.withColumns(
            {"block": block, "turn": F.coalesce((block % share).cast("bigint"), block)}
        )
        with_offsets = skew_safe_join(
            blocks, schedule, ["stream", "turn"], "left", find_hot_keys
        )
        period_start = block_window(F.col("block") - F.col("turn"), period)["release"]
        return with_offsets.withColumn("slot", period_start + F.col("offset"))

    end_slot = (
        assign_slots(weighted.withColumnRenamed("size", "rank"))
        .agg(F.min("slot"))
        .first()[0]
    )
    scheduled_rows = assign_slots(_rank_within_streams(rows, streams)).withColumns(
        {
            **block_window(F.col("block"), period),
            "position": F.col("slot") * block_rows + F.col("rank") % block_rows,
            "selected": F.coalesce(F.col("slot") < F.lit(end_slot), F.lit(False)),
        }
    )
    return unnest_columns(
        scheduled_rows, "block", "release", "deadline", "slot", "position", "selected"
    )
