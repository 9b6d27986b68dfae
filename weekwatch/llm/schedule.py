"""Earliest-deadline-first (EDF) scheduling of integer shares, computed in parallel over slot intervals.

No slot is idle, so the backlog size at any slot depends only on release times. That determines which blocks are
pending at the end of an interval: the lowest-priority ones that have fit in the backlog ever since their release.
Each interval can therefore be scheduled independently, with the same result as a single sequential scheduler.

A *cohort* is a group of ``members`` consecutive streams with equal ``share``, numbered from ``cohort``. Their blocks
have the same release times and deadlines and run round-robin, so a cohort costs the same to compute as one stream.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.llm.frames import let, shuffle_partitions

STRETCH_SLOTS = 1024
SLOTS_PER_COHORT = 4
# The product of a slot number and a share can overflow 64 bits.
SHARE_TYPE = "decimal(38, 0)"


def div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def block_window(block: Column, period: int) -> dict[str, Column]:
    """Return the ``release`` and ``deadline`` of a block whose stream gets the row's ``share`` of ``period`` slots."""
    share = F.col("share")
    slots = F.lit(Decimal(period))
    return {
        "release": div(block * slots, share),
        "deadline": div((block + 1) * slots + share - 1, share),
    }


def _last_blocks(intervals: DataFrame, period: int) -> DataFrame:
    """Return each cohort's last ``block`` released before an interval's ``end``, and the minimum backlog since as ``room``."""
    share = F.col("share")
    slots = F.lit(Decimal(period))
    block = F.col("block")
    blocks = (
        intervals.withColumn("first", div(F.col("begin") * share, slots))
        .withColumn("last", div(F.col("end") * share - 1, slots))
        .withColumn("block", F.explode(F.sequence("first", "last")))
        .withColumns(block_window(block, period))
    )
    interval_window = Window.partitionBy("begin")
    earlier_releases = interval_window.orderBy("release").rangeBetween(
        Window.unboundedPreceding, -1
    )
    later_releases = earlier_releases.orderBy(F.desc("release"))
    # A cohort's first block in an interval also accounts for all of its earlier blocks.
    released_count = F.sum(
        F.col("members") * F.when(block == F.col("first"), block + 1).otherwise(1)
    )
    backlog = F.when(
        F.col("release") > F.col("begin"),
        released_count.over(earlier_releases) - F.col("release"),
    )
    return (
        blocks.withColumn("backlog", backlog)
        .withColumn(
            "room",
            F.least(
                F.min("backlog").over(later_releases),
                released_count.over(interval_window) - F.col("end"),
            ),
        )
        .filter(block == F.col("last"))
        .withColumn(
            "room",
            F.min("room").over(Window.partitionBy("cohort", "block").orderBy("begin")),
        )
    )


def _count_slots_taken(last_blocks: DataFrame) -> DataFrame:
    """Count the cumulative slots ``taken`` by each cohort at the end of each interval."""

    def allocate_backlog(state: Column, block: Column) -> Column:
        def update_state(pending: Column) -> Column:
            release_index = block["place"] - 1
            capacities = F.transform(
                state["rooms"],
                lambda capacity, i: F.when(i < release_index, capacity).otherwise(
                    capacity - pending
                ),
            )
            return F.struct(
                capacities.alias("rooms"),
                F.concat(state["waiting"], F.array(pending)).alias("waiting"),
            )

        min_capacity = F.array_min(
            F.slice(state["rooms"], block["place"], F.size("rooms"))
        )
        return let(F.least(block["members"], min_capacity), update_state)

    block = F.struct("deadline", "cohort", "members", "share", "block", "place")
    interval_ends = (
        last_blocks.repartition(shuffle_partitions(last_blocks), "begin")
        .withColumn(
            "place", F.rank().over(Window.partitionBy("begin").orderBy("release"))
        )
        .groupBy("begin")
        .agg(
            F.sort_array(F.collect_list(block), asc=False).alias("blocks"),
            F.sort_array(F.collect_list("room")).alias("rooms"),
        )
    )
    initial_state = F.struct("rooms", F.array().alias("waiting")).cast(
        "struct<rooms: array<bigint>, waiting: array<bigint>>"
    )
    pending_counts = F.aggregate("blocks", initial_state, allocate_backlog)[
        "waiting"
    ].alias("waiting")
    cohorts = interval_ends.select(
        "begin",
        F.inline(F.arrays_zip("blocks", pending_counts)).alias("own", "waiting"),
    )
    return cohorts.selectExpr(
        "begin", "own.*", "(own.block + 1) * own.members - waiting AS taken"
    )


def _assign_slots(blocks: DataFrame) -> DataFrame:
    """Assign each block in an interval, in deadline order, the first free slot at or after its release as ``offset``."""
    num_blocks = F.size("blocks")

    def assign_slot(assignments: Column, block_index: Column) -> Column:
        def fill_slot(slot: Column) -> Column:
            return F.concat(
                F.slice(assignments, 1, slot - 1),
                F.array(block_index),
                F.slice(assignments, slot + 1, num_blocks),
            )

        release_offset = F.greatest(
            F.element_at("blocks", block_index)["release"] - F.col("begin"), F.lit(0)
        )
        return let(
            release_offset
            + F.array_position(F.slice(assignments, release_offset + 1, num_blocks), 0),
            fill_slot,
        )

    by_deadline = F.sort_array(
        F.collect_list(F.struct("deadline", "stream", "turn", "release"))
    )
    assignments = F.aggregate(
        F.sequence(F.lit(1), num_blocks),
        F.array_repeat(F.lit(0), num_blocks),
        assign_slot,
    )
    by_slot = F.posexplode(
        F.transform(
            assignments, lambda block_index: F.element_at("blocks", block_index)
        )
    )
    slots = (
        blocks.groupBy("begin")
        .agg(by_deadline.alias("blocks"))
        .select("begin", by_slot.alias("slot", "block"))
    )
    return slots.selectExpr("block.stream", "block.turn", "begin + slot AS offset")


def schedule_first_slots(cohorts: DataFrame, period: int, num_slots: int) -> DataFrame:
    """Return the scheduled ``stream`` and its block index (``turn``) for each ``offset`` below ``num_slots``.

    ``cohorts`` (cohort, members, share) must be materialized, and the shares of all streams must sum to ``period``.
    Deadline ties go to the lowest stream id.
    """
    num_partitions = shuffle_partitions(cohorts)
    interval_length = max(STRETCH_SLOTS, SLOTS_PER_COHORT * cohorts.count())
    intervals = (
        cohorts.sparkSession.range(0, num_slots, interval_length)
        .select(
            F.col("id").alias("begin"),
            F.least(F.col("id") + interval_length, F.lit(num_slots)).alias("end"),
        )
        .repartition(num_partitions, "begin")
        .crossJoin(F.broadcast(cohorts))
    )
    blocks = (
        _count_slots_taken(_last_blocks(intervals, period))
        .withColumn(
            "before",
            F.lag("taken", 1, 0).over(Window.partitionBy("cohort").orderBy("begin")),
        )
        .filter("before < taken")
        .repartition(num_partitions, "begin")
        .withColumn("number", F.explode(F.sequence("before", F.col("taken") - 1)))
        .selectExpr(
            "begin",
            "share",
            "cohort + number % members AS stream",
            "number div members AS turn",
        )
    )
    return _assign_slots(blocks.withColumns(block_window(F.col("turn"), period)))
