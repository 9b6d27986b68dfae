"""Queries for model input features and feature monitoring statistics."""

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import FEATURES, SOURCES
from weekwatch.operators import reports, sketches, statistics
from weekwatch.operators.profiles import feature_vector, stacked_profiles
from weekwatch.operators.scaling import fit_scaling, scaling_table, standardize_features
from weekwatch.operators.splitting import Shuffle, plan_split
from weekwatch.plans.features import materialize_profile_keys, materialize_log_profiles
from weekwatch.queries.profiles import host_profile
from weekwatch.session import concurrently
from weekwatch.sources.tables import read_logs
from weekwatch.storage.exports import write_export
from weekwatch.storage.workspace import new_scratch_path


def standardized_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each profile row's raw and standardized feature vectors, and export the statistics as 'scaling'."""
    profiles_df = materialize_log_profiles(read_logs(spark, data_dir))
    scalings = fit_scaling(profiles_df)
    write_export(
        scaling_table(spark, scalings),
        folder or new_scratch_path(spark, "output"),
        "scaling",
    )
    return profiles_df.select(
        "source",
        "entity_key",
        feature_vector().alias("features"),
        standardize_features(scalings).alias("z"),
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and population standard deviation used to standardize each feature."""
    return scaling_table(
        spark, fit_scaling(stacked_profiles(read_logs(spark, data_dir)))
    )


def split_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile row's 80/10/10 split assignment under both the per-source and the aligned ordering."""
    keys_df = materialize_profile_keys(read_logs(spark, data_dir))
    per_source_plan, aligned_plan = concurrently(
        spark,
        lambda: plan_split(keys_df, SOURCES),
        lambda: plan_split(keys_df, SOURCES, Shuffle(aligned=True)),
    )
    return keys_df.withColumns(
        {"split": per_source_plan.label(), "aligned_split": aligned_plan.label()}
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often sources share a user-week, and therefore how often a vote can combine them."""
    return reports.source_overlap(split_profiles(spark, data_dir))


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's weekly level with its overall level, to detect broken feeds and stale models."""
    profiles_df = materialize_log_profiles(read_logs(spark, data_dir))
    return statistics.weekly_feature_drift(profiles_df, fit_scaling(profiles_df))


def clipped_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clipped scaling statistics, which are robust to outlier user-weeks, alongside the unclipped ones."""
    return statistics.clipped_feature_statistics(
        stacked_profiles(read_logs(spark, data_dir))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's upper percentiles, to check rule thresholds against observed behaviour."""
    return sketches.approx_feature_quantiles(
        stacked_profiles(read_logs(spark, data_dir))
    )


def own_history_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's host features with their own last eight weeks instead of the company-wide baseline."""
    return statistics.own_history_deviation(
        host_profile(spark, data_dir), FEATURES["host"]
    )
