"""Test shared-workstation components and lateral movement against pure-Python graph searches."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.helpers import (
    assert_same_rows,
    ts,
    rows_of,
    run_reference_sql,
    make_table_df,
)
from weekwatch.operators.components import shared_pc_groups
from weekwatch.operators.lateral import lateral_reach
from weekwatch.operators.profiles import profile_from_events
from weekwatch.queries import follow_ups
from weekwatch.sources.events import to_log_events
from weekwatch.sources.tables import read_table


def reference_groups(user_pc_pairs) -> list[tuple]:
    neighbours = defaultdict(set)
    for user, pc in user_pc_pairs:
        if user is not None and pc is not None:
            neighbours["user", user].add(("pc", pc))
            neighbours["pc", pc].add(("user", user))
    rows = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        users = [name for kind, name in component if kind == "user"]
        component_id = min(users)
        rows += [
            (user, component_id, len(users), len(component) - len(users))
            for user in users
        ]
    return rows


def reference_reachability(data_dir: str) -> list[tuple]:
    suspicious_keys = {
        row[:2]
        for row in run_reference_sql("auth_profile", data_dir)[1]
        if row[4] >= 5 or row[5] >= 7
    }
    columns, attempts = run_reference_sql("_auth_attempts", data_dir)
    edges_by_user_week = defaultdict(list)
    for row in (dict(zip(columns, attempt, strict=True)) for attempt in attempts):
        key, edge = (row["user_name"], row["week_start"]), (
            row["event_time"],
            row["source_host"],
            row["dest_host"],
        )
        if (
            key in suspicious_keys
            and row["succeeded"]
            and None not in edge
            and edge[1] != edge[2]
        ):
            edges_by_user_week[key].append(edge)

    rows = []
    for key, edges in edges_by_user_week.items():
        origin, arrivals = min(edges)[1], defaultdict(list)
        for time, source, target in sorted(edges):
            hop_counts = (
                [0]
                if source == origin
                else [
                    hops for hops, arrived_at in arrivals[source] if arrived_at < time
                ]
            )
            if hop_counts and target != origin:
                arrivals[target].append((min(hop_counts) + 1, time))
        rows += [
            (*key, host, origin, *map(min, zip(*paths, strict=True)))
            for host, paths in arrivals.items()
            if paths
        ]
    return rows


@pytest.mark.parametrize("tables", ["small_dir", "large_dir", "awkward_dir"])
def test_shared_pc_groups(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    user_pc_pairs = rows_of(
        read_table(spark, data_dir, "logon_log").select("user_name", "pc")
    )
    assert_same_rows(
        follow_ups.shared_pc_groups(spark, data_dir), reference_groups(user_pc_pairs)
    )


def test_long_chain_and_hub_are_contracted_across_chunks(
    spark, monkeypatch, large_scale_paths
):
    monkeypatch.setattr("weekwatch.operators.components.CHUNK_EDGES", 200)
    user_pc_pairs = [
        (f"link{n}", f"link{n + step}") for n in range(2_000) for step in (0, 1)
    ]
    user_pc_pairs += [(f"guest{n}", "kiosk") for n in range(2_000)] + [
        (f"alone{n}", f"link{n}x") for n in range(50)
    ]
    random.Random(1).shuffle(user_pc_pairs)
    logons = to_log_events(
        make_table_df(spark, "logon_log", "user_name pc", user_pc_pairs), "logon"
    )
    assert_same_rows(shared_pc_groups(logons), reference_groups(user_pc_pairs))


@pytest.mark.parametrize("most_packed_moves", [0, 15, 100_000])
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_lateral_reach(spark, request, monkeypatch, tables, most_packed_moves):
    monkeypatch.setattr(
        "weekwatch.operators.lateral.MOST_PACKED_MOVES", most_packed_moves
    )
    data_dir = request.getfixturevalue(tables)
    expected = reference_reachability(data_dir)
    assert max(row[4] for row in expected) > 1
    assert_same_rows(follow_ups.lateral_reach(spark, data_dir), expected)


def trace_reachable_hosts(spark, edges):
    rows = [
        ("ann", ts("2024-11-04") + timedelta(minutes=minute), source, target, "ok")
        for minute, source, target in edges
    ]
    events = to_log_events(
        make_table_df(
            spark, "auth_log", "user_name event_time source_host dest_host status", rows
        ),
        "auth",
    )
    reachable = lateral_reach(
        events, profile_from_events(events, "auth"), suspicious="true"
    )
    return {
        host: (hops, (time - ts("2024-11-04")).seconds // 60)
        for _, _, host, _, hops, time in rows_of(reachable)
    }


@pytest.mark.parametrize("most_packed_moves", [0, 100_000])
def test_min_hops_and_earliest_arrival_can_use_different_paths(
    spark, monkeypatch, most_packed_moves
):
    monkeypatch.setattr(
        "weekwatch.operators.lateral.MOST_PACKED_MOVES", most_packed_moves
    )
    edges = [
        (1, "a", "b"),
        (1, "z", "y"),
        (2, "b", "c"),
        (2, "c", "same time"),
        (3, "c", "d"),
        (4, "d", "a"),
        (9, "a", "c"),
    ]
    assert trace_reachable_hosts(spark, edges) == {
        "b": (1, 1),
        "c": (1, 2),
        "d": (3, 3),
    }


def test_long_chain_is_fully_traversed(spark):
    assert trace_reachable_hosts(
        spark, [(n, f"h{n}", f"h{n + 1}") for n in range(1_000)]
    )["h1000"] == (1_000, 999)
