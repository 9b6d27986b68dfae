"""Edge case tests for the follow-up and summary queries, using synthetic log rows and hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from tests.awkward import write_table
from tests.helpers import RECEIVED_AT, assert_same_rows, ts
from weekwatch.queries.registry import QUERIES
from weekwatch.sources.tables import SCHEMAS

NOON = ts("2024-12-23 12:00")
MONDAY = NOON.date()
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
ACTIVITY_COLUMNS = "user_name pc event_time activity"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as (columns, rows). All other tables are empty."""

    def run_query(query_name: str, **tables: tuple):
        for table, schema in SCHEMAS.items():
            columns, rows = tables.get(table, ("", []))
            records = [
                {"event_id": event_id, "received_at": RECEIVED_AT}
                | dict(zip(columns.split(), row, strict=True))
                for event_id, row in enumerate(rows)
            ]
            field_names = StructType.fromDDL(schema).names
            write_table(
                tmp_path,
                table,
                [tuple(map(record.get, field_names)) for record in records],
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def test_logoff_at_logon_timestamp_closes_session(run):
    events = [
        (0, "Logoff"),
        (0, "Logon"),
        (0, "LOGON"),
        (1, "Logon"),
        (8, "Logon"),
        (9.5, "Logoff"),
        (10, "Logoff"),
    ]
    sessions_df = run(
        "logon_sessions",
        logon_log=(
            ACTIVITY_COLUMNS,
            [("ann", "PC", NOON + n * HOUR, activity) for n, activity in events],
        ),
    )
    expected = [(NOON, NOON, 0, False), (NOON + HOUR, None, None, False)]
    expected += [(NOON + 8 * HOUR, NOON + 9.5 * HOUR, 5400, True)]
    assert_same_rows(sessions_df.drop("user_name", "pc"), expected)


def test_mount_window_excludes_write_at_exactly_twelve_hours(run):
    window_end = NOON + 12 * HOUR
    writes = [
        ("ann", "PC", time, "Write", 10**n)
        for n, time in enumerate([NOON - TICK, NOON, window_end - TICK, window_end])
    ]
    mounts = [("ann", "PC", NOON, "Mount"), ("ann", "PC", NOON, "Unmount")]
    result_df = run(
        "writes_while_mounted",
        device_log=(ACTIVITY_COLUMNS, mounts),
        file_log=(f"{ACTIVITY_COLUMNS} bytes", writes),
    )
    assert_same_rows(result_df, [("ann", "PC", NOON, window_end, 2, 110)])


def test_failures_before_success_requires_six_failures(run):
    counts = {"five": 5, "six": 6}
    failures = [
        (user, NOON - n * HOUR, f"PC{n % 2}", None)
        for user, count in counts.items()
        for n in range(count)
    ]
    attempts = (
        failures
        + [(user, NOON, "PC9", "OK") for user in ("five", "six")]
        + [("five", NOON + TICK, "PC0", "no")]
    )
    result_df = run(
        "failures_before_success",
        auth_log=("user_name event_time source_host status", attempts),
    )
    assert_same_rows(result_df, [("six", NOON, 6, NOON - 5 * HOUR, 2)])


def test_host_is_new_only_in_first_seen_week(run):
    auth_rows = [
        ("ann", NOON + week * WEEK, host)
        for week, hosts in ((0, "aab"), (1, "bA"), (5, "a"))
        for host in hosts
    ]
    result_df = run(
        "first_seen_hosts", auth_log=("user_name event_time dest_host", auth_rows)
    ).drop("user_name")
    assert_same_rows(
        result_df,
        [(MONDAY, 2, 2, 2), (MONDAY + WEEK, 2, 1, 3), (MONDAY + 5 * WEEK, 1, 0, 3)],
    )


@pytest.mark.parametrize("other_words", [0, 600])
def test_message_counts_once_per_topic_regardless_of_word_list_size(run, other_words):
    words = [("C++", "code"), ("job offer", "exit"), ("quit", "exit")]
    words += [(f"w{n}", "other") for n in range(other_words)]
    bodies = [
        "I QUIT for a job offer",
        "I QUIT for a job offer",
        "quit: c++",
        "quite a job  offer, c++x",
        None,
    ]
    mail_table = (
        "sender date_text body",
        [("ann@x", "2024-12-23", body) for body in bodies],
    )
    result_df = run(
        "watch_word_weekly", mail_log=mail_table, watch_words=("word topic", words)
    ).drop("user_name", "week_start")
    assert_same_rows(
        result_df, [("code", 1, ["c++"]), ("exit", 3, ["job offer", "quit"])]
    )


def test_message_with_multiple_external_recipients_counts_once(run):
    messages = [
        ("A@out ; b@out,bo@FIRM.example", "é😀"),
        ("a@out", None),
        ("bo@firm.example,", "inside"),
        (None, "x"),
    ]
    mail_table = (
        "sender date_text recipients body",
        [("ann@x", "2024-12-23", *message) for message in messages],
    )
    assert_same_rows(
        run("mail_recipients_weekly", mail_log=mail_table),
        [("ann", MONDAY, 3, 2, 2, 2)],
    )


def test_user_baseline_uses_previous_eight_weeks(run):
    counts = {-9: 50, -8: 1, -4: 3, -2: 1, -1: 3, 0: 7}
    logons = [
        ("ann", "PC", NOON + week * WEEK, "Logon")
        for week, count in counts.items()
        for _ in range(count)
    ]
    result_df = run("own_history_deviation", logon_log=(ACTIVITY_COLUMNS, logons))
    result_df = result_df.filter(
        f"week_start = '{MONDAY}' AND feature IN ('logons', 'unique_pcs')"
    )
    result_df = result_df.drop("user_name", "week_start")
    assert_same_rows(
        result_df,
        [("logons", 7, 4, 2.0, 1.0, 5.0), ("unique_pcs", 1, 4, 1.0, 0.0, None)],
    )


def test_drift_compares_each_week_with_overall_baseline(run):
    counts = {("ann", 0): 1, ("bo", 0): 1, ("ann", 1): 2, ("bo", 1): 4}
    mail_rows = [
        (user, str(MONDAY + week * WEEK), "hi")
        for (user, week), count in counts.items()
        for _ in range(count)
    ]
    result_df = run(
        "weekly_feature_drift", mail_log=("sender date_text subject", mail_rows)
    ).filter("feature = 'emails'")
    stddev = 1.5**0.5
    expected = [
        (MONDAY, 2, 1.0, 1.0, 2.0, stddev, -1 / stddev),
        (MONDAY + WEEK, 2, 3.0, 3.0, 2.0, stddev, 1 / stddev),
    ]
    assert_same_rows(result_df.drop("source", "feature"), expected)


def test_row_is_late_only_if_received_after_event_week(run):
    next_week = ts("2024-12-30")
    rows = [
        (1, "ann", NOON, next_week - TICK),
        (1, "ann", NOON, next_week),
        (2, None, NOON - WEEK, next_week),
    ]
    file_table = (
        "event_id user_name event_time received_at",
        [*rows, (3, None, None, next_week)],
    )
    result_df = run("log_quality_report", file_log=file_table).filter("total_rows > 0")
    assert_same_rows(result_df, [("file", 4, 1, 1, 2, 1, 1, NOON, NOON)])


def test_most_common_spelling_breaks_ties_lexicographically(run):
    auth_table = (
        "user_name",
        [("ann",), ("ann",), ("Ann ",), ("Ann ",), ("ánn",), ("bo",)],
    )
    result_df = run(
        "user_name_variants",
        auth_log=auth_table,
        mail_log=("sender", [("ANN@x",), ("bo@x",)]),
    )
    assert_same_rows(
        result_df, [("ann", ["ANN", "Ann ", "ann"], ["auth", "mail"], 5, "Ann ")]
    )


class TestRuleSummaries:
    """Ann mounts a drive in three consecutive weeks around New Year, then after a gap. Ann and Bo each fail one login."""

    @pytest.fixture
    def summary(self, run):
        event_times = [NOON + week * WEEK for week in (0, 1, 2, 4)]
        tables = {
            "logon_log": (
                ACTIVITY_COLUMNS,
                [("ann", "PC", time, "Logon") for time in event_times],
            ),
            "device_log": (
                ACTIVITY_COLUMNS,
                [
                    ("ann", "PC", time, activity)
                    for time in event_times
                    for activity in ("Mount", "Unmount")
                ],
            ),
            "auth_log": (
                "user_name event_time status",
                [("ann", event_times[1], "Fail"), ("bo", event_times[2], "Fail")],
            ),
        }
        return lambda query_name: run(query_name, **tables)

    def test_streak_spans_year_boundary_and_ends_at_gap(self, summary):
        assert_same_rows(
            summary("indicator_streaks"),
            [("ann", "usb_activity", MONDAY, date(2025, 1, 6), 3)],
        )

    def test_watchlist(self, summary):
        ann_row = (
            "ann",
            4,
            4,
            ["Credential Access", "Exfiltration"],
            2,
            MONDAY + WEEK,
            1,
        )
        assert_same_rows(
            summary("user_watchlist"),
            [ann_row, ("bo", 1, 1, ["Credential Access"], 1, MONDAY + 2 * WEEK, 2)],
        )

    def test_trend(self, summary):
        expected = [
            (week, "Exfiltration", *rest)
            for week, *rest in ((0, 1, 0), (1, 1, 1), (2, 2, 1), (4, 1, 0))
        ]
        expected += [(1, "Credential Access", 1, 0), (2, "Credential Access", 2, 1)]
        rows = [
            (
                MONDAY + week * WEEK,
                tactic,
                1,
                active_users,
                1 / active_users,
                prev_count,
            )
            for week, tactic, active_users, prev_count in expected
        ]
        assert_same_rows(summary("tactic_weekly_trend"), rows)

    def test_evidence(self, summary):
        result_df = (
            summary("alert_evidence_events")
            .filter("entity_key = 'ann|2024-12-30'")
            .drop("entity_key", "event_time")
        )
        assert_same_rows(
            result_df, [("usb_activity", "device", 2), ("low_success_rate", "auth", 0)]
        )

    def test_cooccurrence(self, summary):
        result_df = summary("indicator_cooccurrence").filter("both_count > 0")
        assert_same_rows(
            result_df, [("low_success_rate", "usb_activity", 2, 4, 1, 0.2)]
        )

    def test_overlap(self, summary):
        result_df = (
            summary("source_overlap")
            .filter("basis = 'profile' AND user_weeks > 0")
            .drop("basis", "in_mail")
        )
        assert_same_rows(
            result_df,
            [(True, False, 3, 0.6), (True, True, 1, 0.2), (False, True, 1, 0.2)],
        )
