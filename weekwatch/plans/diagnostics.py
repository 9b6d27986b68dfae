"""Autoencoder diagnostics: per-feature error attribution and bottleneck size search."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.models.autoencoder import (
    TrainingRun,
    reconstruction_error,
    train_autoencoders,
)
from weekwatch.operators.profiles import feature_names, feature_vector
from weekwatch.operators.scoring import error_thresholds
from weekwatch.plans.features import Features
from weekwatch.plans.settings import Settings
from weekwatch.session import small_table
from weekwatch.storage.workspace import materialize

BOTTLENECK_SIZES = (1, 2, 4, 8)


def error_attribution(reconstructions_df: DataFrame) -> DataFrame:
    """Compute each feature's ``share`` of a test row's reconstruction error, and its rank (``place``).

    Expects the output of ``autoencoder_scores``.
    """
    return (
        reconstructions_df.filter("split = 'test'")
        .withColumns({"names": feature_names(), "raw": feature_vector()})
        .selectExpr(
            "*",
            "zip_with(reconstruction, z, (rebuilt, given) -> (rebuilt - given) * (rebuilt - given)) AS squares",
            "aggregate(squares, 0D, (total, square) -> total + square) AS total",
            "transform(squares, square -> coalesce(try_divide(square, total), 0D)) AS shares",
            "sort_array(transform(shares, (share, nth) -> struct(-share, nth))).nth AS largest_first",
        )
        .selectExpr("*", "posexplode(largest_first) AS (larger_shares, nth)")
        .selectExpr(
            "source",
            "entity_key",
            "names[nth] AS feature",
            "raw[nth] AS raw_value",
            "z[nth] AS z",
            "reconstruction[nth] AS reconstruction",
            "shares[nth] AS share",
            "larger_shares + 1 AS place",
            "ae_flag",
        )
    )


def _errors_by_bottleneck(
    features: Features, training_runs: Sequence[TrainingRun]
) -> DataFrame:
    """Return the held-out rows with ``errors``, a map from bottleneck size to reconstruction error."""
    models = {}
    for run in training_runs:
        models.setdefault(run.settings.bottleneck, {})[run.source] = run.model
    errors = F.map_from_arrays(
        F.lit(list(models)), F.array(*map(reconstruction_error, models.values()))
    )
    return materialize(
        features.held_out().select("source", "split", errors.alias("errors")),
        "bottleneck-errors",
    )


def bottleneck_search(
    features: Features,
    bottlenecks: Sequence[int] = BOTTLENECK_SIZES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train an autoencoder per bottleneck size, and compare its loss and flags with those of the configured size."""
    default_size = settings.autoencoder.bottleneck
    candidates = [
        replace(settings.autoencoder, bottleneck=size)
        for size in sorted({*bottlenecks, default_size})
    ]
    training_runs = train_autoencoders(
        features.require_enough_rows().vectors, features.sizes, candidates
    )
    errors_df = _errors_by_bottleneck(features, training_runs).selectExpr(
        "source",
        "split",
        f"errors[{default_size}] AS default_err",
        "explode(errors) AS (bottleneck, ae_err)",
    )
    model_keys = ["source", "bottleneck"]
    thresholds_df = error_thresholds(
        errors_df, [settings.percentile], model_keys, features.most_validation_rows
    )
    thresholds = {
        (row.source, row.bottleneck): row.threshold for row in thresholds_df.collect()
    }

    def summarize_run(run: TrainingRun) -> tuple:
        key = run.source, run.settings.bottleneck
        fit_stats = len(run.model.parameters), run.best_epoch, min(run.val_losses)
        return *key, *fit_stats, thresholds[key], thresholds[run.source, default_size]

    summary_df = small_table(
        errors_df.sparkSession,
        map(summarize_run, training_runs),
        "source string, bottleneck int, parameters int, best_epoch int, val_loss double, "
        "threshold double, default_threshold double",
    )
    return (
        errors_df.filter("split = 'test'")
        .join(F.broadcast(summary_df), model_keys)
        .groupBy(*summary_df.columns)
        .agg(
            F.expr("count(*) AS test_rows"),
            F.expr("count_if(ae_err > threshold) AS flagged"),
            F.expr(
                "count_if(ae_err > threshold AND default_err > default_threshold) AS shared_flags"
            ),
        )
        .drop("default_threshold")
    )
