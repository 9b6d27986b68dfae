"""Tests for thresholds, score fusion, rules and reports using handcrafted scores and features."""

import pytest

from tests.helpers import assert_same_rows
from weekwatch.catalog import ALL_FEATURES, SOURCES, feature_type
from weekwatch.operators import reports
from weekwatch.operators.fusion import fuse
from weekwatch.operators.rules import RULES, with_indicators, with_tags
from weekwatch.operators.scoring import calibrate, flag_scores
from weekwatch.operators.site_rules import ignored_site_rules
from weekwatch.operators.splitting import TooFewRowsError
from weekwatch.session import small_table
from weekwatch.sources.tables import read_table

RAW_SCORE_SCHEMA = (
    "source string, entity_key string, split string, ae_err double, iso_raw double"
)
SCORE_SCHEMA = (
    "source string, entity_key string, ae_flag int, iso double, ae_err double"
)


def test_flags_only_scores_strictly_above_threshold_for_any_source(spark):
    rows = [("vpn", f"v{n}", "validation", float(n), 9.0) for n in range(1, 11)]
    rows += [
        ("vpn", "low", "test", 9.5, -1.0),
        ("vpn", "high", "test", 9.6, 3.0),
        ("vpn", "seen", "train", 99.0, 99.0),
    ]
    rows += [
        ("door's", key, split, 2.0, 0.3)
        for key, split in [("v", "validation"), ("tied", "test")]
    ]
    scores = small_table(spark, rows, RAW_SCORE_SCHEMA)
    calibration = calibrate(scores)
    assert calibration.thresholds["vpn"] == pytest.approx(9.55)
    assert_same_rows(
        flag_scores(scores, calibration),
        [
            ("vpn", "low", 0, 0.0, 9.5),
            ("vpn", "high", 1, 4 / (4 + 1e-9), 9.6),
            ("door's", "tied", 0, 0.0, 2.0),
        ],
    )


def test_calibration_error_names_source_without_validation_rows(spark):
    with pytest.raises(TooFewRowsError, match="vpn"):
        calibrate(
            small_table(spark, [("vpn", "k", "test", 1.0, 1.0)], RAW_SCORE_SCHEMA)
        )


def test_fused_flag_requires_votes_from_at_least_half_of_present_sources(spark):
    expected_flags = {(1,): 1, (0,): 0, (1, 0): 1, (1, 0, 0): 0, (0, 1, 1): 1}
    rows = [
        (SOURCES[n], str(flags), flag, 0.5, 3.0)
        for flags in expected_flags
        for n, flag in enumerate(flags)
    ]
    decisions = fuse(small_table(spark, rows, SCORE_SCHEMA))
    assert_same_rows(
        decisions.select(
            "entity_key", "models_present", "votes", "fused_flag", "composite_score"
        ),
        [
            (str(flags), len(flags), sum(flags), flag, 1.75)
            for flags, flag in expected_flags.items()
        ],
    )


def test_flagged_decisions_outrank_higher_scores(spark):
    rows = [
        ("auth", "b", 1, 0.0, 1.0),
        ("auth", "a", 1, 0.0, 1.0),
        ("auth", "c", 0, 0.9, 50.0),
        ("auth", "d", 0, 0.0, 0.0),
    ]
    top_df = reports.top_anomalies(
        fuse(small_table(spark, rows, SCORE_SCHEMA), ["auth"]), count=3
    )
    assert_same_rows(
        top_df.select("place", "entity_key"), [(1, "a"), (2, "b"), (3, "c")]
    )


def test_rules_fire_at_threshold_boundaries(spark):
    cases = [
        ({}, []),
        (
            {
                "offhour_logons": 2,
                "unique_pcs": 3,
                "file_writes": 39,
                "file_ops": 99,
                "bytes_total": 499_999_999,
            },
            [],
        ),
        (
            {"offhour_logons": 3, "unique_pcs": 4, "file_ops": 100},
            ["offhours_access", "multi_host_access", "write_burst"],
        ),
        (
            {"file_writes": 40, "bytes_total": 500_000_000, "usb_mounts": 1},
            ["write_burst", "large_bytes", "usb_activity"],
        ),
        (
            {
                "auth_events": 20,
                "auth_success": 15,
                "success_rate": 0.75,
                "night_auth": 4,
                "uniq_src": 4,
                "uniq_dst": 6,
            },
            [],
        ),
        (
            {"auth_events": 23, "auth_success": 17, "success_rate": 0.74},
            ["auth_fail_spike", "low_success_rate"],
        ),
        ({"night_auth": 5, "uniq_src": 5}, ["night_auth_spike", "host_sprawl"]),
        ({"uniq_dst": 7, "kw_hits": 4, "emails": 79}, ["host_sprawl"]),
        ({"kw_hits": 5, "emails": 80}, ["neg_keyword_spike", "email_surge"]),
    ]
    schema = ", ".join(f"{name} {feature_type(name)}" for name in ALL_FEATURES)
    features = small_table(
        spark,
        ([values.get(name) for name in ALL_FEATURES] for values, _ in cases),
        schema,
    )
    for row, (_, expected_rules) in zip(
        with_tags(with_indicators(features)).collect(), cases, strict=True
    ):
        assert {rule.name: row[rule.name] for rule in RULES} == {
            rule.name: rule.name in expected_rules for rule in RULES
        }
        assert row.tags == sorted(
            rule.tag for rule in RULES if rule.name in expected_rules
        )


def test_histograms_include_max_in_last_bin_and_expand_zero_width_range(spark):
    scores = small_table(
        spark,
        [("auth", str(error), 0, 0.25, error) for error in (0.0, 0.3, 5.0)],
        SCORE_SCHEMA,
    )
    bins = reports.score_histograms(scores, {"auth": 1.0})
    assert bins.count() == 100
    assert_same_rows(
        bins.filter("row_count > 0").drop("source"),
        [
            ("ae_err", 0, 0.0, 0.1, 1, 1.0),
            ("ae_err", 3, 0.3, 0.4, 1, 1.0),
            ("ae_err", 49, 4.9, 5.0, 1, 1.0),
            ("iso", 25, 0.25, 0.27, 3, None),
        ],
    )


def test_ignored_site_rules_include_reason(spark, awkward_dir):
    assert_same_rows(
        ignored_site_rules(read_table(spark, awkward_dir, "site_rules")).select(
            "rule_name", "problem"
        ),
        [
            ("e", "no_threshold"),
            ("f", "unknown_feature"),
            ("g", "unknown_comparison"),
            (None, "no_rule_name"),
        ],
    )
