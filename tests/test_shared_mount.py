"""Test that queries that materialize intermediate tables run on a cluster with a shared checkpoint mount."""

import pytest

from tests.cluster import assert_runs_in_warehouse, assert_runs_on_shared_mount
from weekwatch.queries.registry import QUERIES

MATERIALIZING_QUERIES = [
    "alert_evidence_events",
    "anomaly_rate",
    "autoencoder_attribution",
    "approx_error_thresholds",
    "autoencoder_history",
    "autoencoder_bottleneck_search",
    "autoencoder_scores",
    "autoencoder_fit",
    "baseline_scores",
    "decision_history",
    "detect_and_explain",
    "detect_aligned_top_tagged",
    "detect_and_explain_uploads",
    "detect_per_person",
    "detect_top_anomalies",
    "error_thresholds",
    "clipped_feature_statistics",
    "detect_with_missing_log",
    "explained_decisions",
    "event_timeline",
    "fused_decisions",
]


@pytest.mark.parametrize("name", MATERIALIZING_QUERIES)
def test_query_runs_on_shared_mount(spark, awkward_dir, tiny_dir, tmp_path, name):
    assert_runs_on_shared_mount(
        spark,
        QUERIES[name],
        tiny_dir if name.endswith("uploads") else awkward_dir,
        tmp_path,
    )


NO_CHECKPOINT_QUERIES = [
    "alert_evidence_events",
    "anomaly_rate",
    "autoencoder_attribution",
    "approx_error_thresholds",
    "autoencoder_history",
    "autoencoder_bottleneck_search",
    "autoencoder_scores",
    "autoencoder_fit",
    "baseline_scores",
    "decision_history",
    "detect_and_explain",
    "detect_aligned_top_tagged",
    "detect_and_explain_uploads",
    "detect_per_person",
    "detect_top_anomalies",
    "error_thresholds",
    "clipped_feature_statistics",
    "detect_with_missing_log",
    "explained_decisions",
    "event_timeline",
    "fused_decisions",
]


@pytest.mark.parametrize("name", NO_CHECKPOINT_QUERIES)
def test_query_runs_without_checkpoint_dir(
    spark, awkward_dir, tiny_dir, tmp_path, name
):
    assert_runs_in_warehouse(
        spark,
        QUERIES[name],
        tiny_dir if name.endswith("uploads") else awkward_dir,
        tmp_path,
    )
