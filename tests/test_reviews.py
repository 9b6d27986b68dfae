"""Tests for the cross-validated user-week sweep, decision history and synthetic incident drill."""

import hashlib
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    ts,
    rows_of,
    run_reference_sql,
    make_table_df,
)
from weekwatch.catalog import FEATURES, SOURCES
from weekwatch.models.autoencoder import AutoencoderSettings
from weekwatch.models.forest import ForestSettings, expected_depth
from weekwatch.models.network import reconstruct
from weekwatch.plans import drill, routine, sweep
from weekwatch.plans.features import prepare_features_from_logs
from weekwatch.plans.history import DecisionHistory
from weekwatch.plans.settings import Settings
from weekwatch.plans.training import fit_models
from weekwatch.queries import jobs
from weekwatch.sources.tables import read_logs

NEW_WEEK = date(2025, 1, 6)


def test_sweep_scores_each_user_week_in_assigned_fold(spark, awkward_dir, tmp_path):
    sweep_df = jobs.sweep_all_user_weeks(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        sweep_df.select("entity_key", "tags"),
        run_reference_sql("attack_tags", awkward_dir)[1],
    )
    decisions = sweep_df.toPandas().set_index("entity_key")
    split_rows = run_reference_sql("split_profiles", awkward_dir)[1]
    thresholds, losses = (
        pd.concat(
            map(pd.read_csv, (tmp_path / name).glob("version-000001/*.csv"))
        ).set_index(["source", "fold"])
        for name in ("thresholds", "training_losses")
    )
    assert len(losses) == 3 * 10 * 15
    for source in SOURCES:
        source_keys = [
            key for row_source, key, *_ in split_rows if row_source == source
        ]
        hashed_keys = sorted(
            (hashlib.md5(f"42{source}|{key}".encode()).digest(), key)
            for key in source_keys
        )
        assert decisions[f"{source}_fold"].dropna().to_dict() == {
            key: n % 10 for n, (_, key) in enumerate(hashed_keys)
        }
        for fold, fold_rows in decisions.groupby(f"{source}_fold"):
            margins = (
                fold_rows[f"{source}_ae_err"] - thresholds.threshold[source, int(fold)]
            )
            assert (
                (fold_rows[f"{source}_ae_flag"] == (margins > 0))
                | (margins.abs() < 1e-12)
            ).all()
            assert (
                fold_rows[f"{source}_iso"].min() == 0
                and fold_rows[f"{source}_iso"].max() < 1
            )


def test_sweep_has_expected_flag_rate_and_no_fold_leakage(
    spark, large_dir, tmp_path, monkeypatch
):
    def fit_spy(folds, settings):
        captured.extend([folds.as_sources(), original_fit(folds, settings)])
        return captured[1]

    captured, original_fit = [], sweep.Folds.fit
    monkeypatch.setattr(sweep.Folds, "fit", fit_spy)
    sweep_df = sweep.sweep_all_user_weeks(
        read_logs(spark, large_dir, ["mail"]), str(tmp_path)
    )
    assert 0.03 < sweep_df.selectExpr("avg(mail_ae_flag)").first()[0] <= 0.07
    fold_assignments = sweep_df.selectExpr(
        "'mail/' || mail_fold AS source", "entity_key"
    )
    split_counts = (
        captured[0]
        .vectors.join(fold_assignments, ["source", "entity_key"])
        .groupBy("split")
        .count()
    )
    assert rows_of(split_counts) == [("test", sweep_df.count())]


def test_training_folds_on_shared_rows_matches_separate_training(spark, small_dir):
    settings = Settings(
        autoencoder=AutoencoderSettings(epochs=2),
        forest=ForestSettings(trees=30, sample_size=4),
    )
    folds = sweep.Folds(
        prepare_features_from_logs(read_logs(spark, small_dir, ["auth", "mail"])),
        settings.shuffle,
    )
    shared_models = folds.fit(settings)
    separate_models = fit_models(folds.as_sources(), settings)
    assert len(shared_models.networks) == len(shared_models.forests) == 20
    for name, network in separate_models.networks.items():
        assert np.array_equal(
            shared_models.networks[name].parameters, network.parameters
        )
        assert all(
            map(
                np.array_equal,
                shared_models.forests[name],
                separate_models.forests[name],
            )
        )


def test_late_rows_withdraw_raised_alert_after_restart(spark, tmp_path, monkeypatch):
    def make_attempts(user: str, day: str, *statuses: str) -> list[tuple]:
        return [(user, ts(f"{day} 12:00"), status) for status in statuses]

    def make_auth_logs(rows: list[tuple]) -> dict:
        return {
            "auth": make_table_df(
                spark, "auth_log", "user_name event_time status", rows
            )
        }

    historical_rows = [
        row
        for i in range(30)
        for row in make_attempts(f"user{i}", "2024-12-02", "ok", "ok", "ok", "no")
    ]
    models = routine.load_or_train_models(
        make_auth_logs(historical_rows), NEW_WEEK, str(tmp_path)
    )
    week1, week2, week3 = (date(2025, 1, day) for day in (6, 13, 20))
    history = DecisionHistory(spark, str(tmp_path), models, NEW_WEEK)
    assert history.apply(
        week1,
        make_auth_logs(historical_rows + make_attempts("ann", "2025-01-07", "no")),
    )
    late_logs = make_auth_logs(make_attempts("ann", "2025-01-08", "ok", "ok", "ok"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("weekwatch.plans.history.fuse", None)
        history.apply(week2, late_logs)

    history = DecisionHistory(spark, str(tmp_path), models, NEW_WEEK)
    device_logs = {
        "device": make_table_df(
            spark, "device_log", "user_name event_time", [("ann", ts("2025-01-08"))]
        )
    }
    with pytest.raises(ValueError, match="2025-01-13 was cut short"):
        history.apply(week3, device_logs)
    assert (
        history.apply(week2, late_logs)
        and not history.apply(week2, late_logs)
        and history.apply(week3, device_logs)
    )
    versions = history.read().selectExpr(
        "version", "delivery_week", "replaced_week", "size(tags)", "alert_change"
    )
    assert_same_rows(
        versions, [(1, week1, week2, 1, "raised"), (2, week2, None, 0, "withdrawn")]
    )


def test_latest_decision_versions_match_routine_scores(spark, awkward_dir, tmp_path):
    current_rows = (
        jobs.decision_history(spark, awkward_dir, str(tmp_path))
        .where("replaced_week IS NULL")
        .collect()
    )
    scores = [
        (source, row.entity_key, row[f"{source}_ae_err"], row[f"{source}_ae_flag"])
        for row in current_rows
        for source in SOURCES
        if row[f"{source}_ae_flag"] is not None
    ]
    routine_scores = jobs.score_new_weeks(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        scores, routine_scores.select("source", "entity_key", "ae_err", "ae_flag")
    )
    tags = dict(run_reference_sql("attack_tags", awkward_dir)[1])
    assert (
        all(row.tags == tags[row.entity_key] for row in current_rows)
        and max(row.version for row in current_rows) > 1
    )


def reference_isolation_scores(forest, z: np.ndarray) -> np.ndarray:
    total_path_length = 0
    for sizes, features, split_values in zip(*forest, strict=True):
        node, depth = np.zeros(len(z), int), 0
        while (is_internal := features[node] >= 0).any():
            node = np.where(
                is_internal,
                2 * node
                + 1
                + (z[np.arange(len(z)), features[node]] > split_values[node]),
                node,
            )
            depth = depth + is_internal
        total_path_length = total_path_length + (depth + expected_depth(sizes[node]))
    return (
        2
        ** (-total_path_length / len(forest.sizes) / expected_depth(forest.sizes[0, 0]))
        - 0.5
    )


def test_drill_metrics_match_pairwise_reference_for_each_detector(
    spark, awkward_dir, monkeypatch
):
    features = prepare_features_from_logs(read_logs(spark, awkward_dir))
    models = fit_models(features)
    monkeypatch.setattr(drill, "fit_models", lambda *_: models)
    actual = rows_of(drill.planted_incident_drill(features))
    vectors = features.vectors.toPandas()
    expected = []

    def compute_scores(rows: pd.DataFrame, source: str, detector: str) -> np.ndarray:
        scaling = features.scalings[source]
        network = models.networks[source]
        z = (rows[list(FEATURES[source])].to_numpy() - scaling.means) / [
            stddev or 1 for stddev in scaling.deviations
        ]
        if detector == "autoencoder":
            return reconstruct(network.parameters, network.widths, z)[1]
        return (
            reference_isolation_scores(models.forests[source], z)
            if detector == "forest"
            else sum(z.T * z.T) / z.shape[1]
        )

    for (name, source, increments), detector in product(
        drill.SCENARIOS, ("baseline", "autoencoder", "forest")
    ):
        source_rows = vectors[vectors.source == source]
        incidents = source_rows[source_rows.split == "test"].copy()
        incidents[list(increments)] += list(increments.values())
        incidents["success_rate"] = incidents.auth_success / incidents.auth_events
        incident_scores = compute_scores(incidents, source, detector)
        control_scores = compute_scores(
            source_rows[source_rows.split == "test"], source, detector
        )
        threshold = float(
            np.percentile(
                compute_scores(
                    source_rows[source_rows.split == "validation"], source, detector
                ),
                95,
            )
        )
        tp = int((incident_scores > threshold).sum())
        fp = int((control_scores > threshold).sum())
        auc = float((np.sign(incident_scores[:, None] - control_scores).mean() + 1) / 2)
        metrics = (tp / len(incident_scores), tp / (tp + fp) if tp + fp else None, auc)
        expected.append(
            (name, detector, source, threshold, len(incident_scores), tp, fp, *metrics)
        )
    assert len({row[:2] for row in actual}) == len(actual) == 12
    assert_same_rows(actual, expected)
