"""Tests for the column expressions. All addresses and message texts are synthetic."""

from datetime import date

import pytest

from tests.helpers import ts, rows_of
from weekwatch.catalog import AUTH_DAY_HOURS, OFFICE_HOURS, Vocabulary
from weekwatch.functions.text import body_length, keyword_hit, sender_user, parse_bigint
from weekwatch.functions.times import is_off_hours, parse_event_time, week_start
from weekwatch.session import small_table


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, values, data_type="string") -> dict:
        return dict(
            rows_of(
                small_table(
                    spark, [(value,) for value in values], f"value {data_type}"
                ).select("value", column)
            )
        )

    return evaluate_column


def test_extra_timestamp_formats_are_opt_in(evaluate):
    expected = {
        " 09.03.2025 02:30": ts("2025-03-09 02:30"),
        "2024/11/04 09:15:02": ts("2024-11-04 09:15:02"),
        "2024-11-04": ts("2024-11-04"),
        "31.02.2025 02:30": None,
    }
    assert (
        evaluate(
            parse_event_time("value", ["dd.MM.yyyy HH:mm", "yyyy/MM/dd HH:mm:ss"]),
            expected,
        )
        == expected
    )
    assert evaluate(parse_event_time("value"), ["2024/11/04 09:15:02"]) == {
        "2024/11/04 09:15:02": None
    }


def test_timestamps_are_parsed_without_timezone_conversion(evaluate):
    expected = {
        "2024-11-04": ts("2024-11-04 00:00:00"),
        " 2024-11-04t09:15:02z ": ts("2024-11-04 09:15:02"),
        "2024-11-03T23:15:02-11:00": ts("2024-11-03 23:15:02"),
        "2024-11-04 09:15:02.9999999999+25:00": ts("2024-11-04 09:15:02.999999"),
        "2025-03-09 02:30:00": ts("2025-03-09 02:30:00"),
        "1/2/2025 3:04:05": ts("2025-01-02 03:04:05"),
        "02/29/2024 23:59:59": ts("2024-02-29 23:59:59"),
        "FRI, 4 NOV 2024 09:15:02 -0800 (PST)": ts("2024-11-04 09:15:02"),
        "31 dec 2024 09:15:02": ts("2024-12-31 09:15:02"),
    }
    assert evaluate(parse_event_time("value"), expected) == expected


def test_invalid_timestamps_parse_to_null(evaluate):
    invalid = [
        None,
        "",
        "150885",
        "2024",
        "2024-11",
        "2024-11-04T",
        "2024-11-04Z",
        "2024-11-04 09:15",
        "2024-11-04\n",
    ]
    invalid += [
        "2025-02-30",
        "0000-01-01",
        "2024-11-04 24:00:00",
        "2024-11-04 09:15:60",
        "13/4/2024 9:15:02",
    ]
    invalid += [
        "11/4/2024",
        "4 Nox 2024 09:15:02",
        "31 Nov 2024 09:15:02",
        "4 Nov 2024 09:15:02x",
        "２０２４-11-04",
    ]
    assert evaluate(parse_event_time("value"), invalid) == dict.fromkeys(invalid)


def test_weeks_run_from_monday_to_sunday(evaluate):
    expected = {
        ts("2024-01-07 23:59:59"): date(2024, 1, 1),
        ts("2024-01-08 00:00:00"): date(2024, 1, 8),
        ts("2025-01-01 12:00:00"): date(2024, 12, 30),
    }
    assert evaluate(week_start("value"), expected, "timestamp_ntz") == expected


@pytest.mark.parametrize(
    ("hours", "clocks"),
    [
        (OFFICE_HOURS, ["07:59", "08:00", "19:59", "20:00"]),
        (AUTH_DAY_HOURS, ["06:59", "07:00", "20:59", "21:00"]),
    ],
)
def test_off_hours_begin_and_end_on_the_hour(evaluate, hours, clocks):
    expected = dict(
        zip(
            (ts(f"2024-11-09 {time}") for time in clocks),
            [True, False, False, True],
            strict=True,
        )
    )
    assert evaluate(is_off_hours(hours, "value"), expected, "timestamp_ntz") == expected


def test_sender_user(evaluate):
    expected = {
        "Al.B@x": "Al.B",
        "Al Bo <a@x>": "Al",
        "Al\u00a0Bo": "Al",
        "<a@x>": "<a",
        "@x": None,
        " a": None,
        None: None,
    }
    assert evaluate(sender_user("value"), expected) == expected


def test_body_length_counts_code_points(evaluate):
    expected = {None: 0, "": 0, "😀é ": 3}
    assert evaluate(body_length("value"), expected) == expected


def test_keywords_match_whole_words_only(evaluate):
    hits = ["I QUIT.", "quit, angry", "quite quit", "😀quit😀", "a\nfrustrat"]
    misses = [
        None,
        "quite",
        "frustrated",
        "équit",
        "𠮷quit",
        "quit𠮷",
        "_quit",
        "quit2",
    ]
    expected = dict.fromkeys(hits, 1) | dict.fromkeys(misses, 0)
    assert evaluate(keyword_hit(Vocabulary().keywords, "value"), expected) == expected


def test_keywords_match_special_characters_literally(evaluate):
    expected = {"c++ it is": 1, "ccc": 0, "it's": 1, "a\\b": 1, "${x}": 1, "50%s": 1}
    assert (
        evaluate(
            keyword_hit(["C++", "it's", "a\\b", "${x}", "50%s"], "value"), expected
        )
        == expected
    )


def test_parse_bigint(evaluate):
    expected = {
        "-1": -1,
        "+7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "12 kB": None,
        "1.5": None,
        "1e3": None,
    }
    assert evaluate(parse_bigint("value"), expected) == expected
