"""Tests for the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from weekwatch.queries.registry import QUERIES

PURE_EXPRESSION_QUERIES = [
    "combined_profile",
    "attack_tags",
    "log_quality_report",
    "logon_sessions",
    "writes_while_mounted",
    "failures_before_success",
    "first_seen_hosts",
    "mail_recipients_weekly",
    "watch_word_weekly",
    "own_history_deviation",
    "indicator_streaks",
]


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PURE_EXPRESSION_QUERIES)
def test_no_python_udfs_cartesian_products_or_nested_loop_joins(plan_of, name):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("mail_profile", 1),
        ("host_profile", 2),
        ("auth_profile", 2),
        ("split_profiles", 0),
        ("flagged_scores", 0),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Join|SinglePartition|collect_", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("file_weekly")
    assert (
        "ReadSchema: struct<event_time:timestamp_ntz,user_name:string,activity:string,bytes:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(user_name), IsNotNull(event_time)]" in plan


def test_mail_date_is_parsed_once(plan_of):
    assert plan_of("mail_profile").count("as timestamp_ntz") == 1


def test_each_upload_table_is_scanned_and_unpacked_once(plan_of):
    plan = plan_of("upload_auth_profile")
    assert re.findall(r"^\(\d+\) (Scan|MapInArrow)", plan, re.MULTILINE) == [
        "Scan",
        "Scan",
        "MapInArrow",
    ]
