"""Test sigma-clipped statistics against NumPy and approximate aggregates against exact values."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows_of, run_reference_sql
from weekwatch.operators.sketches import approx_host_counts
from weekwatch.queries import baseline, features, follow_ups
from weekwatch.sources.events import to_log_events, with_user_week
from weekwatch.sources.tables import read_table


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sorted_feature_values(data_dir: str) -> dict[tuple, np.ndarray]:
    values_by_feature = defaultdict(list)
    for source, *_, feature, value in run_reference_sql("_feature_values", data_dir)[1]:
        values_by_feature[source, feature].append(value)
    return {key: np.sort(values) for key, values in values_by_feature.items()}


def assert_within_rank_tolerance(
    estimate: float, sorted_values, percentile: float
) -> None:
    min_rank = max(1, math.floor((percentile - 0.1) * len(sorted_values) / 100))
    max_rank = min(
        len(sorted_values), math.ceil(1 + (percentile + 0.1) * len(sorted_values) / 100)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_clipped_feature_statistics(spark, data_dir):
    expected = []
    for key, values in sorted_feature_values(data_dir).items():
        inliers, iterations = values, 0
        while (
            iterations < 10
            and not (
                is_inlier := np.abs(inliers - inliers.mean())
                <= 3 * inliers.std() + 1e-9
            ).all()
        ):
            inliers, iterations = inliers[is_inlier], iterations + 1
        raw_stats, clipped_stats = (
            (len(x), float(x.mean()), float(x.std())) for x in (values, inliers)
        )
        expected.append((*key, *raw_stats, iterations, *clipped_stats))
    assert_same_rows(features.clipped_feature_statistics(spark, data_dir), expected)


def test_approx_feature_quantiles(spark, data_dir):
    values = sorted_feature_values(data_dir)
    rows = rows_of(features.approx_feature_quantiles(spark, data_dir))
    assert len(rows) == 18 * 4
    for source, feature, percentile, profile_rows, estimate in rows:
        assert profile_rows == len(values[source, feature])
        assert_within_rank_tolerance(estimate, values[source, feature], percentile)


def test_approx_error_thresholds(spark, data_dir):
    scores = run_reference_sql("baseline_scores", data_dir)[1]
    rows = rows_of(baseline.approx_error_thresholds(spark, data_dir))
    assert len(rows) == 3
    for source, validation_rows, threshold in rows:
        errors = sorted(
            round(row[3], 9)
            for row in scores
            if (row[0], row[2]) == (source, "validation")
        )
        assert validation_rows == len(errors)
        assert_within_rank_tolerance(round(threshold, 9), errors, 95)


def test_approx_auth_host_counts(spark, data_dir):
    events = with_user_week(
        to_log_events(read_table(spark, data_dir, "auth_log"), "auth")
    )
    attempts = Counter()
    src_hosts = defaultdict(set)
    dst_hosts = defaultdict(set)
    for user, week, src_host, dst_host in rows_of(
        events.select("user_name", "week_start", "src_host", "dst_host")
    ):
        attempts[user, week] += 1
        src_hosts[user, week].add(src_host)
        dst_hosts[user, week].add(dst_host)

    rows = rows_of(follow_ups.approx_auth_host_counts(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == attempts
    for user, week, _, *estimates in rows:
        dst_hosts_4w = set().union(
            *(dst_hosts[user, week - timedelta(weeks=lag)] for lag in range(4))
        )
        for estimate, hosts in zip(
            estimates,
            (src_hosts[user, week], dst_hosts[user, week], dst_hosts_4w),
            strict=True,
        ):
            exact = len(hosts - {None})
            assert abs(estimate - exact) <= max(min(1, exact), 0.05 * exact)


def test_approx_host_counts_with_high_cardinality(spark):
    log = spark.range(400_000).selectExpr(
        "'svc' AS user",
        "TIMESTAMP_NTZ '2024-11-04' + make_dt_interval(int(id % 2) * 7) AS time",
        "string(id) AS dst_host",
    )
    latest = (
        approx_host_counts(to_log_events(log, "auth"))
        .orderBy("week_start")
        .collect()[-1]
    )
    assert (
        latest.src_estimate,
        latest.dst_estimate,
        latest.dst_estimate_4w,
    ) == pytest.approx((0, 200_000, 400_000), rel=0.05)


def test_approx_auth_heavy_hitters(spark, data_dir):
    expected = []
    for field in ("user_name", "source_host", "dest_host"):
        counts = Counter(
            name
            for (name,) in rows_of(
                read_table(spark, data_dir, "auth_log").select(field).dropna()
            )
        )
        total = counts.total()
        expected += [
            (field, name, count, total)
            for name, count in counts.items()
            if 100 * count >= total
        ]
    assert_same_rows(follow_ups.approx_auth_heavy_hitters(spark, data_dir), expected)
