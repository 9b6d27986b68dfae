"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

Each iteration assigns every node a leader, the node with the lowest random priority that it is known
to be connected to, and contracts the graph onto those leaders. The node count shrinks by a constant
factor in expectation, so even a long path takes a logarithmic number of iterations. Each task first
finds the local components of each chunk of its edges, so only a few iterations are needed in practice.
The final iteration runs once the remaining edges fit in a single chunk.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.operators.joins import skew_safe_join
from weekwatch.storage.workspace import materialize

CHUNK_EDGES = 500_000


def _chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_chunk_leaders(edges: pa.Table) -> pa.Table:
    """Map each node in a chunk of edges to the lowest-priority node in its local component."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[endpoints.indices] = np.concatenate(
        [edges["a_priority"], edges["b_priority"]]
    )
    priority_order = np.argsort(priorities)
    a, b = np.argsort(priority_order)[endpoints.indices].reshape(2, -1)

    leader = np.arange(len(priorities))
    while (unmerged := leader[a] != leader[b]).any():
        a, b = leader[a[unmerged]], leader[b[unmerged]]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while (leader != leader[leader]).any():
            leader = leader[leader]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.table(
        {
            "node": nodes,
            "leader": pc.take(nodes, leader),
            "priority": priorities[priority_order][leader],
        }
    )


def _find_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    chunk_size = CHUNK_EDGES
    node_type = edges.schema["a"].dataType.simpleString()

    def find_local_leaders(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_size):
            yield from _find_chunk_leaders(chunk).to_batches()

    return (
        edges.selectExpr(
            "a",
            "b",
            f"xxhash64(a, {iteration}) AS a_priority",
            f"xxhash64(b, {iteration}) AS b_priority",
        )
        .mapInArrow(
            find_local_leaders, f"node {node_type}, leader {node_type}, priority bigint"
        )
        .groupBy("node")
        .agg(F.expr("min(struct(priority, leader)).leader AS leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``leader`` for materialized ``edges`` with string or numeric endpoints ``a`` and ``b``.

    Two nodes have the same leader if and only if a path connects them.
    """
    leader_mappings = []
    while edges.count() > CHUNK_EDGES:
        leaders = materialize(_find_leaders(edges, len(leader_mappings)), "leaders")
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_safe_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        contracted_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(contracted_edges.distinct(), "edges")

    components = materialize(
        _find_leaders(edges.coalesce(1), len(leader_mappings)), "leaders"
    )
    for leaders in reversed(leader_mappings):
        joined = skew_safe_join(
            leaders,
            components.selectExpr("node AS leader", "leader AS final"),
            ["leader"],
            "left",
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader"), "components"
        )
    return components


def shared_pc_groups(logons: DataFrame) -> DataFrame:
    """Group users transitively connected by shared workstations, naming each group by its minimum user name."""
    valid_logons = logons.filter("user_name IS NOT NULL AND pc IS NOT NULL")
    edges = materialize(
        valid_logons.selectExpr(
            "concat('u', user_name) AS a", "concat('p', pc) AS b"
        ).distinct(),
        "edges",
    )
    user_name_expr = "IF(startswith(node, 'u'), substr(node, 2), NULL) AS user_name"
    nodes = connected_components(edges).selectExpr("leader", user_name_expr)
    groups = nodes.groupBy("leader").agg(
        F.min("user_name").alias("group_name"),
        F.count("user_name").alias("group_users"),
        F.expr("count_if(user_name IS NULL) AS group_pcs"),
    )
    users = nodes.filter("user_name IS NOT NULL")
    return skew_safe_join(users, materialize(groups, "groups"), ["leader"]).drop(
        "leader"
    )
