"""Queries for the individual model training and scoring steps."""

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import SOURCE_LOGS
from weekwatch.models import autoencoder, forest, peers
from weekwatch.operators.scaling import fit_scaling, standardize_features
from weekwatch.operators.scoring import calibrate, flag_scores
from weekwatch.plans import diagnostics, drill, training
from weekwatch.plans.features import (
    Features,
    prepare_features_from_logs,
    materialize_log_profiles,
)
from weekwatch.session import small_table
from weekwatch.sources.tables import read_logs
from weekwatch.storage.exports import write_export
from weekwatch.storage.workspace import new_scratch_path


def _load_features(spark: SparkSession, data_dir: str) -> Features:
    return prepare_features_from_logs(read_logs(spark, data_dir))


def autoencoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an autoencoder per source and return the weights."""
    return autoencoder.weights_table(
        spark, training.fit_networks(_load_features(spark, data_dir))
    )


def autoencoder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation loss per source and epoch, flagging the selected epoch."""
    features = _load_features(spark, data_dir).require_enough_rows()
    return autoencoder.history_table(
        spark, autoencoder.train_autoencoders(features.vectors, features.sizes)
    )


def autoencoder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconstructions and errors for the held-out user-weeks, with the threshold and test-set flags."""
    scores_df = training.autoencoder_scores(_load_features(spark, data_dir))
    return scores_df.select(
        "source",
        "entity_key",
        "split",
        "z",
        "reconstruction",
        "ae_err",
        "threshold",
        "ae_flag",
    )


def autoencoder_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each scored user-week's reconstruction error by feature."""
    return diagnostics.error_attribution(
        training.autoencoder_scores(_load_features(spark, data_dir))
    )


def autoencoder_bottleneck_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare narrower bottlenecks with the default of 8, which is wider than the auth and mail inputs."""
    return diagnostics.bottleneck_search(_load_features(spark, data_dir))


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 200 isolation trees per source and return their nodes."""
    features = _load_features(spark, data_dir)
    return forest.node_table(forest.grow_forests(features.vectors, features.sizes))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return path lengths and isolation forest scores (raw and scaled to [0, 1]) for the test user-weeks."""
    return training.compute_forest_scores(_load_features(spark, data_dir))


def source_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each source's test rows with both models. The thresholds are exported as 'thresholds'."""
    features = _load_features(spark, data_dir)
    raw_scores_df = training.train_and_score(features)
    calibration = calibrate(
        raw_scores_df, most_validation_rows=features.most_validation_rows
    )
    thresholds_df = small_table(
        spark, calibration.thresholds.items(), "source string, threshold double"
    )
    write_export(
        thresholds_df, folder or new_scratch_path(spark, "output"), "thresholds"
    )
    return flag_scores(raw_scores_df, calibration)


def planted_incident_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and AUC for both models and the baseline on incidents injected into the test set."""
    return drill.planted_incident_drill(_load_features(spark, data_dir))


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user-weeks by host behaviour so that each can be compared with its peers."""
    profiles_df = materialize_log_profiles(
        read_logs(spark, data_dir, SOURCE_LOGS["host"])
    )
    return peers.peer_groups(
        profiles_df.withColumn("z", standardize_features(fit_scaling(profiles_df)))
    )
