"""Threshold, fusion and report queries for the baseline, which requires no training.

A row's mean squared z-score replaces the reconstruction error, and its maximum absolute z-score replaces
the isolation forest score. The queries use the same operators as the model-based jobs.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import SOURCES
from weekwatch.operators import reports, rules, scoring
from weekwatch.operators.fusion import fuse
from weekwatch.operators.splitting import Shuffle
from weekwatch.plans.detection import DECISIONS_EXPORT, export_mapping
from weekwatch.plans.features import (
    Features,
    prepare_features_from_logs,
    prepare_features,
    materialize_profiles_and_log_sizes,
)
from weekwatch.plans.training import compute_baseline_scores
from weekwatch.sources.tables import read_logs
from weekwatch.storage.exports import write_export
from weekwatch.storage.workspace import new_scratch_path, materialize


class _BaselineResult(NamedTuple):
    features: Features
    scores: DataFrame
    thresholds: Mapping[str, float]

    def explained(self) -> DataFrame:
        return rules.explain(
            fuse(self.scores), rules.scored_evidence(self.features.vectors)
        )


def _load_features(spark: SparkSession, data_dir: str) -> Features:
    return prepare_features_from_logs(read_logs(spark, data_dir))


def _score_baseline(
    spark: SparkSession, data_dir: str, shuffle: Shuffle = Shuffle()
) -> _BaselineResult:
    features = prepare_features_from_logs(
        read_logs(spark, data_dir), shuffle
    ).require_enough_rows()
    raw_scores_df = compute_baseline_scores(features)
    calibration = scoring.calibrate(
        raw_scores_df, most_validation_rows=features.most_validation_rows
    )
    return _BaselineResult(
        features,
        scoring.flag_scores(raw_scores_df, calibration),
        calibration.thresholds,
    )


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-week's distance from its source's mean."""
    distances_df = scoring.baseline_scores(_load_features(spark, data_dir).vectors)
    return distances_df.select(
        "source", "entity_key", "split", "mean_square", "max_abs"
    )


def error_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's alert threshold: the exact 95th percentile of its validation errors."""
    features = _load_features(spark, data_dir)
    thresholds_df = scoring.error_thresholds(
        compute_baseline_scores(features),
        most_validation_rows=features.most_validation_rows,
    )
    return thresholds_df.drop("percentile")


def approx_error_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's alert threshold in a single pass."""
    return scoring.approx_error_thresholds(
        compute_baseline_scores(_load_features(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's alert volume at alternative percentiles, for tuning thresholds to analyst capacity."""
    features = _load_features(spark, data_dir)
    return scoring.threshold_sweep(
        compute_baseline_scores(features),
        most_validation_rows=features.most_validation_rows,
    )


def flagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's test rows with their flag, scaled secondary score and error."""
    return _score_baseline(spark, data_dir).scores


def fused_decisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fuse per-source scores by user-week, adding the vote and composite score. Also exports the result as CSV."""
    decisions_df = materialize(
        fuse(_score_baseline(spark, data_dir).scores), "decisions"
    )
    write_export(
        decisions_df, folder or new_scratch_path(spark, "output"), DECISIONS_EXPORT
    )
    return decisions_df


def fused_decisions_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions using the same split order for all sources, so that most get votes from two or three."""
    return fuse(_score_baseline(spark, data_dir, Shuffle(aligned=True)).scores)


def scored_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored user-week's unscaled features from the sources that scored it."""
    return rules.scored_evidence(_load_features(spark, data_dir).vectors)


def explained_decisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return every decision with its indicators and attack-technique tags. Also exports the result as CSV."""
    explained_df = materialize(
        _score_baseline(spark, data_dir).explained(), "decisions"
    )
    export_mapping(explained_df, folder or new_scratch_path(spark, "output"))
    return explained_df


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of flagged decisions, overall and by number of voting sources."""
    return reports.anomaly_rate(fuse(_score_baseline(spark, data_dir).scores))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-ranked decisions for analyst triage."""
    return reports.top_anomalies(fuse(_score_baseline(spark, data_dir).scores))


def top_tagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 highest-ranked decisions with their explanatory tags."""
    return reports.top_tagged_anomalies(_score_baseline(spark, data_dir).explained())


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags among flagged user-weeks."""
    return reports.top_tags(_score_baseline(spark, data_dir).explained())


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin histograms of each source's errors and secondary scores, with the alert threshold."""
    result = _score_baseline(spark, data_dir)
    return reports.score_histograms(result.scores, result.thresholds)


def score_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 2D histogram of the two scores per source, to show where they disagree."""
    return reports.score_density_grid(_score_baseline(spark, data_dir).scores)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run: the row count of each log, profile and split, and each source's threshold."""
    profiles_df, log_row_counts = materialize_profiles_and_log_sizes(
        read_logs(spark, data_dir)
    )
    features = prepare_features(profiles_df, SOURCES)
    raw_scores_df = compute_baseline_scores(features)
    thresholds = scoring.thresholds_by_source(
        raw_scores_df, most_validation_rows=features.most_validation_rows
    )
    return reports.run_summary(log_row_counts, features.sizes, thresholds)
