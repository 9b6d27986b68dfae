"""Deduplication, running sums and exact distinct counts on a stream."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import USER_WEEK_KEYS, Vocabulary
from weekwatch.operators.profiles import profile_from_totals
from weekwatch.operators.tallies import (
    to_distinct_count_increments,
    compute_log_metrics,
    unpivot_distinct_columns,
    sum_by_key,
    split_metric_columns,
)
from weekwatch.session import union_all


def _deduplicate_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew one task. Each Arrow
    batch is therefore deduplicated before the shuffle. The state store holds a 16-byte digest per distinct row.
    """
    row_json = F.to_json(F.array(*(F.col(name).cast("string") for name in df.columns)))
    batch_deduped_df = df.mapInArrow(_deduplicate_per_batch, df.schema)
    hashed_df = batch_deduped_df.withColumn(
        "digest", F.unhex(F.sha2(row_json, 256)).substr(1, 16)
    )
    return hashed_df.dropDuplicates(["digest"]).drop("digest")


def running_totals(
    df: DataFrame, keys: Sequence[str], amounts: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute per-key running sums of the ``amounts`` columns and exact distinct counts of the ``names`` columns.

    Streaming does not support ``count(DISTINCT)``, and a per-key set would grow without bound for a hot key.
    Instead, the first occurrence of each value increments a sum by one. This keeps state entries small
    and distributes a hot key's values across all state partitions.
    """
    increment_dfs = [df.select(*keys, *amounts)]
    if names:
        increment_dfs.append(
            to_distinct_count_increments(
                deduplicate_stream(unpivot_distinct_columns(df, keys, names)),
                keys,
                names,
            )
        )
    return sum_by_key(union_all(increment_dfs), keys, [*amounts, *names]).fillna(
        0, list(names)
    )


def running_profile(
    streams: Mapping[str, DataFrame], source: str, words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Build a source's weekly profile from its log streams, for use in update output mode."""
    metrics_df = compute_log_metrics(streams, words)
    return profile_from_totals(
        running_totals(metrics_df, USER_WEEK_KEYS, *split_metric_columns(metrics_df)),
        source,
    )
