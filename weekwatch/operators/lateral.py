"""Lateral movement: the hosts that a user reached through time-ordered paths within one week.

Each move between hosts is an edge, and the search relaxes all edges once per hop. An edge is traversable
if its source was reached strictly earlier, and is an improvement if it reaches its destination sooner than
any shorter path. Most user-weeks are small, so thousands are processed together in one task. A user-week
with more than ``MOST_PACKED_MOVES`` moves is never collected into one row; it uses iterative joins instead.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import USER_WEEK_KEYS
from weekwatch.operators.joins import hot_keys, skew_safe_join
from weekwatch.operators.rules import RULES
from weekwatch.sources.events import with_user_week
from weekwatch.storage.files import join_path, escape_glob, store
from weekwatch.storage.workspace import new_scratch_path, materialize

MOST_PACKED_MOVES = 100_000

_HOST_SPRAWL_CONDITION = next(
    rule.condition for rule in RULES if rule.name == "host_sprawl"
)
_REACH_SCHEMA = "user_name string, week_start date, host string, origin string, hops int, first_reached timestamp_ntz"
_START = np.iinfo(np.int64).min
_NEVER = np.iinfo(np.int64).max


def _trace_packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find reachable hosts in memory. Each input row is a user-week with its moves sorted by ascending time."""
    for batch in batches:
        moves = batch["moves"].flatten()
        parent_row = pc.list_parent_indices(batch["moves"]).to_numpy()
        hosts = pa.concat_arrays(
            [moves.field("src_host"), moves.field("dst_host")]
        ).dictionary_encode()
        # A node is a (user-week, host) pair, so the whole batch can be processed as one graph.
        node_codes = (
            np.tile(parent_row, 2) * len(hosts.dictionary) + hosts.indices.to_numpy()
        )
        nodes, endpoints = np.unique(node_codes, return_inverse=True)
        node_row, node_host = np.divmod(nodes, len(hosts.dictionary))
        (source, target), event_time = (
            endpoints.reshape(2, -1),
            moves.field("event_time").cast(pa.int64()).to_numpy(),
        )

        origins = source[np.unique(parent_row, return_index=True)[1]]
        arrival = np.full(len(nodes), _NEVER)
        hops = np.zeros(len(nodes), np.int32)
        arrival[origins] = _START
        for hop in count(1):
            can_improve = event_time < arrival[target]
            source = source[can_improve]
            target = target[can_improve]
            event_time = event_time[can_improve]
            traversable = arrival[source] < event_time
            if not traversable.any():
                break
            hops[target[traversable & (arrival[target] == _NEVER)]] = hop
            np.minimum.at(arrival, target[traversable], event_time[traversable])

        reached = np.flatnonzero(hops)
        yield pa.record_batch(
            {name: batch[name].take(node_row[reached]) for name in USER_WEEK_KEYS}
            | {
                "host": hosts.dictionary.take(node_host[reached]),
                "origin": hosts.dictionary.take(node_host[origins[node_row[reached]]]),
                "hops": hops[reached],
                "first_reached": pa.array(arrival[reached], pa.timestamp("us")),
            }
        )


def _trace_by_joins(all_moves: DataFrame) -> DataFrame:
    """Find reachable hosts with iterative joins.

    Each hop writes only the arrival times it improved and prunes moves that can no longer improve any.
    """
    spark, moves = all_moves.sparkSession, all_moves
    arrivals_path = new_scratch_path(spark, "arrivals")
    get_hot_hosts = cache(
        lambda host_col: hot_keys(all_moves, [*USER_WEEK_KEYS, host_col])
    )

    def join_on_host(
        df: DataFrame, hosts: DataFrame, host_col: str, how: str
    ) -> DataFrame:
        hosts = hosts.withColumnRenamed("host", host_col)
        return skew_safe_join(
            df,
            hosts,
            [*USER_WEEK_KEYS, host_col],
            how,
            lambda *_: get_hot_hosts(host_col),
        )

    first_moves = moves.groupBy(*USER_WEEK_KEYS).agg(
        F.expr("min(struct(event_time, src_host)) AS first")
    )
    start_time = "first.event_time - INTERVAL 1 MICROSECOND AS first_reached"
    arrivals = first_moves.selectExpr(
        *USER_WEEK_KEYS,
        "first.src_host AS host",
        "first.src_host AS origin",
        start_time,
    )
    for hop in count():
        frontier = store(arrivals, join_path(arrivals_path, f"hops={hop}"))
        if frontier.isEmpty():
            break
        candidates = join_on_host(moves, frontier, "dst_host", "left").filter(
            "(event_time < first_reached) IS NOT FALSE"
        )
        moves = materialize(candidates.select(all_moves.columns), "busy-moves")
        traversable = join_on_host(moves, frontier, "src_host", "inner").filter(
            "event_time > first_reached"
        )
        by_host = traversable.groupBy(
            *USER_WEEK_KEYS, F.col("dst_host").alias("host"), "origin"
        )
        arrivals = by_host.agg(F.min("event_time").alias("first_reached"))

    reached = (
        spark.read.schema(_REACH_SCHEMA)
        .parquet(escape_glob(arrivals_path))
        .filter("hops > 0")
    )
    min_aggs = (F.min(name).alias(name) for name in ("hops", "first_reached"))
    return reached.groupBy(*USER_WEEK_KEYS, "host", "origin").agg(*min_aggs)


def lateral_reach(
    auth_events: DataFrame,
    auth_profile: DataFrame,
    suspicious: str = _HOST_SPRAWL_CONDITION,
) -> DataFrame:
    """Return every host reached by a path of successful moves, for each profile row matching ``suspicious``.

    Paths start at ``origin``, the source host of the week's first move. ``hops`` is the length of the shortest
    path to the host and ``first_reached`` is the earliest arrival time; they may come from different paths.
    """
    flagged_weeks = materialize(
        auth_profile.filter(suspicious).select(*USER_WEEK_KEYS, "auth_success"),
        "traced-weeks",
    )
    all_moves = with_user_week(auth_events).filter(
        "success = 1 AND src_host != dst_host"
    )
    all_moves = all_moves.select(*USER_WEEK_KEYS, "event_time", "src_host", "dst_host")
    fits_in_memory = F.col("auth_success") <= MOST_PACKED_MOVES

    packed_reach = (
        skew_safe_join(
            all_moves,
            flagged_weeks.filter(fits_in_memory).select(USER_WEEK_KEYS),
            USER_WEEK_KEYS,
        )
        .groupBy(*USER_WEEK_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(event_time, src_host, dst_host))) AS moves"
            )
        )
        .mapInArrow(_trace_packed, _REACH_SCHEMA)
    )
    large_weeks = flagged_weeks.filter(~fits_in_memory).select(USER_WEEK_KEYS)
    if large_weeks.isEmpty():
        return packed_reach
    large_week_moves = materialize(
        skew_safe_join(all_moves, large_weeks, USER_WEEK_KEYS).distinct(), "busy-moves"
    )
    return packed_reach.unionByName(_trace_by_joins(large_week_moves))
