"""Tests for identity resolution, which links user names to people. All names and addresses are synthetic."""

import pytest

from tests.helpers import ts, rows_of, make_table_df
from weekwatch.queries import jobs, profiles

NOON = ts("2024-11-04 12:00")


@pytest.fixture(scope="module")
def logs(spark):
    user_pc_pairs = [("ann", "PC-1")] * 3 + [
        ("Ann ", "pc-1"),
        ("bo", "PC-1"),
        ("ann", "kiosk"),
        ("bo", "kiosk"),
        (None, "PC-1"),
    ]
    senders = [
        "ANN@firm.example",
        '"Ann\u00a0 Lee" <ann@firm.example>',
        "Help Desk <ann@firm.example>",
    ]
    senders += [
        "Help Desk <bo@firm.example>",
        " bo",
        "ann@elsewhere.example",
        "@firm.example",
        None,
    ]
    return {
        "logon": make_table_df(
            spark,
            "logon_log",
            "user_name pc event_time",
            [(*pair, NOON) for pair in user_pc_pairs],
        ),
        "file": make_table_df(spark, "file_log", "user_name", []),
        "device": make_table_df(spark, "device_log", "user_name", []),
        "auth": make_table_df(
            spark,
            "auth_log",
            "user_name event_time",
            [(name, NOON) for name in ("ANN", "Pc-1$", "KIOSK$")],
        ),
        "mail": make_table_df(
            spark,
            "mail_log",
            "sender date_text subject",
            [(sender, "2024-11-04", "hi") for sender in senders],
        ),
    }


def test_identity_resolution_merges_user_weeks_and_preserves_event_counts(
    spark, small_dir
):
    by_name, by_person = (
        rows_of(
            query(spark, small_dir).selectExpr(
                "count(*)", "sum(logons)", "sum(auth_events)"
            )
        )[0]
        for query in (profiles.combined_profile, profiles.person_profile)
    )
    assert by_person[0] < by_name[0]
    assert by_person[1:] == by_name[1:]


def test_most_per_person_decisions_use_multiple_models(spark, small_dir, tmp_path):
    decisions = jobs.detect_per_person(spark, small_dir, str(tmp_path))
    assert (tmp_path / "attack_mapping").exists()
    assert decisions.join(
        profiles.person_profile(spark, small_dir), "entity_key", "left_anti"
    ).isEmpty()
    assert decisions.filter("models_present > 1").count() > decisions.count() / 2
