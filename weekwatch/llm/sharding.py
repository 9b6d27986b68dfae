"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2008).

Each partition permutes its rows. The number sent to each destination is sampled to match a uniform permutation
of the whole table. Rows are exchanged once, and each destination permutes the rows it receives.
A destination is a *segment*, a contiguous range of one shard's slots roughly the size of an input partition, so no
task has to hold a whole shard. The matrix is never materialized: each task samples the row it needs from the seed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.llm.frames import (
    nest_columns,
    shuffle_partitions,
    stored,
    unnest_columns,
)

# monotonically_increasing_id() encodes the partition id, followed by this many bits for the row index within it.
_ROW_INDEX_BITS = 33


def draw_hypergeometric(
    rng: np.random.Generator, sizes: np.ndarray, count: int
) -> np.ndarray:
    """Sample ``count`` items without replacement and return how many fall into each group of ``sizes``.

    NumPy's sampler is limited to 10**9 items. This one runs a Bernoulli trial per item, then repeats to correct
    any shortfall or surplus. Every step treats items symmetrically, so all subsets are equally likely.
    """
    sampled = np.zeros_like(sizes)
    while shortfall := count - sampled.sum():
        pool = sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def allocate_partition_rows(
    seed: int, partition_sizes: np.ndarray, segment_sizes: np.ndarray, partition: int
) -> np.ndarray:
    """Return the number of rows that ``partition`` sends to each segment.

    Segment slots are split recursively between the two halves of the partition range. Each split has its own
    deterministic seed, so every task that computes it gets the same result.
    """
    low = 0
    high = len(partition_sizes)
    slots = segment_sizes
    while high - low > 1:
        middle = (low + high) // 2
        lower_slots = draw_hypergeometric(
            np.random.default_rng([seed, low, high]),
            slots,
            partition_sizes[low:middle].sum(),
        )
        low, high, slots = (
            (low, middle, lower_slots)
            if partition < middle
            else (middle, high, slots - lower_slots)
        )
    return slots


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a gapless ``slot`` within it, replacing any columns with those names.

    Shard sizes differ by at most one row, with the larger shards first. The order is determined by the seed and
    the input partitioning. Row values are not used, so null, long and duplicate rows are treated like any other
    and there are no hot keys. Some shards are empty if there are fewer rows than shards. Writing the result with
    ``partitionBy("shard")`` needs no further shuffle.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    permuted = nest_columns(
        df, draw=F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    ).sortWithinPartitions("draw")
    # Materialize so that the count and the shuffle see the same rows, even if tasks are retried.
    permuted = stored(
        permuted.select("row", F.monotonically_increasing_id().alias("place")),
        "permuted",
    )
    row_counts = dict(
        permuted.groupBy(F.shiftright("place", _ROW_INDEX_BITS)).count().collect()
    )
    partition_sizes = np.array(
        [
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0) + 1)
        ]
    )

    num_segments = shards * -(-max(len(row_counts), shuffle_partitions(df)) // shards)
    base_size, remainder = divmod(int(partition_sizes.sum()), num_segments)
    segment_sizes = base_size + (np.arange(num_segments) < remainder)

    @F.arrow_udf("int")
    def assign_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segment_ends = {}
        for batch in batches:
            partitions, row_indices = np.divmod(batch.to_numpy(), 1 << _ROW_INDEX_BITS)
            segment_ids = np.empty(len(batch), np.int32)
            for partition in np.unique(partitions):
                if partition not in segment_ends:
                    segment_ends[partition] = allocate_partition_rows(
                        seed, partition_sizes, segment_sizes, partition
                    ).cumsum()
                in_partition = partitions == partition
                segment_ids[in_partition] = np.searchsorted(
                    segment_ends[partition], row_indices[in_partition], "right"
                )
            yield pa.array(segment_ids)

    slot_offset_sql = f"segment div {shards} * {base_size}L + (least(segment, {remainder}) - shard + {shards - 1}) div {shards}"
    permutation_window = Window.partitionBy("segment").orderBy(
        F.xxhash64("place", F.lit(seed)), "place"
    )
    sharded = (
        permuted.withColumn("segment", assign_segments("place"))
        .repartitionById(num_segments, "segment")
        .withColumn("shard", F.col("segment") % shards)
        .withColumn(
            "slot",
            F.expr(slot_offset_sql) + F.row_number().over(permutation_window) - 1,
        )
    )
    return unnest_columns(sharded, "shard", "slot")
