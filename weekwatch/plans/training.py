"""Train autoencoders and isolation forests on prepared features, and score the held-out rows."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import ALL_FEATURES
from weekwatch.functions.literals import sql_list
from weekwatch.models.autoencoder import (
    Autoencoder,
    TrainingRun,
    reconstruction_error,
    train_autoencoders,
    with_reconstruction,
)
from weekwatch.models.detector import Detector
from weekwatch.models.forest import Forest, grow_forests, load_forests, with_isolation
from weekwatch.operators.scoring import (
    baseline_scores,
    min_max_scale,
    thresholds_by_source,
    with_flag,
)
from weekwatch.plans.features import Features
from weekwatch.plans.settings import Settings
from weekwatch.session import concurrently
from weekwatch.storage.workspace import materialize


class Models(NamedTuple):
    """The autoencoder training run (including losses) and isolation forest for each source."""

    trainings: list[TrainingRun]
    forests: dict[str, Forest]

    @property
    def networks(self) -> dict[str, Autoencoder]:
        return {run.source: run.model for run in self.trainings}


def fit_forests(
    features: Features, settings: Settings = Settings()
) -> dict[str, Forest]:
    """Fit an isolation forest for each source."""
    return load_forests(grow_forests(features.vectors, features.sizes, settings.forest))


def _train_networks(features: Features, settings: Settings) -> list[TrainingRun]:
    return train_autoencoders(
        features.require_enough_rows().vectors, features.sizes, [settings.autoencoder]
    )


def fit_networks(
    features: Features, settings: Settings = Settings()
) -> dict[str, Autoencoder]:
    """Fit an autoencoder for each source."""
    return Models(_train_networks(features, settings), {}).networks


def fit_models(features: Features, settings: Settings = Settings()) -> Models:
    """Fit each source's autoencoder and isolation forest concurrently."""
    spark = features.require_enough_rows().vectors.sparkSession
    return Models(
        *concurrently(
            spark,
            *(
                partial(fit, features, settings)
                for fit in (_train_networks, fit_forests)
            ),
        )
    )


def fit_detectors(
    features: Features, settings: Settings = Settings()
) -> dict[str, Detector]:
    """Fit a detector (scaling, autoencoder, threshold and isolation forest) for each source."""
    models = fit_models(features, settings)
    errors_df = features.vectors.withColumn(
        "ae_err", reconstruction_error(models.networks)
    )
    thresholds = thresholds_by_source(
        errors_df, settings.percentile, features.most_validation_rows
    )
    return {
        source: Detector(
            features.scalings[source],
            network,
            thresholds[source],
            models.forests[source],
        )
        for source, network in models.networks.items()
    }


def score_held_out_rows(features: Features, models: Models) -> DataFrame:
    """Materialize raw scores for reuse: reconstruction errors for validation and test rows, forest scores for test rows."""
    errors_df = features.held_out().withColumn(
        "ae_err", reconstruction_error(models.networks)
    )
    scores_df = with_isolation(errors_df, models.forests, only=F.col("split") == "test")
    return materialize(
        scores_df.select("source", "entity_key", "split", "ae_err", "iso_raw"), "scores"
    )


def train_and_score(features: Features, settings: Settings = Settings()) -> DataFrame:
    """Train new models and return their raw scores from ``score_held_out_rows``."""
    return score_held_out_rows(features, fit_models(features, settings))


def compute_baseline_scores(features: Features) -> DataFrame:
    """Compute raw scores using distances from the mean in place of the two models."""
    distances_df = baseline_scores(features.vectors)
    return distances_df.selectExpr(
        "source", "entity_key", "split", "mean_square AS ae_err", "max_abs AS iso_raw"
    )


def autoencoder_scores(
    features: Features, settings: Settings = Settings()
) -> DataFrame:
    """Return the held-out rows with reconstruction, ae_err, threshold and, for test rows only, ae_flag."""
    held_out_df = features.held_out().select(
        "source", "entity_key", "split", "z", *ALL_FEATURES
    )
    errors_df = materialize(
        with_reconstruction(held_out_df, fit_networks(features, settings)),
        "reconstructions",
    )
    flagged_df = with_flag(
        errors_df,
        thresholds_by_source(
            errors_df, settings.percentile, features.most_validation_rows
        ),
    )
    return flagged_df.withColumn("ae_flag", F.expr("IF(split = 'test', ae_flag, NULL)"))


def compute_forest_scores(
    features: Features, settings: Settings = Settings()
) -> DataFrame:
    """Return mean_path, iso_raw and iso for test rows. iso is iso_raw min-max scaled over the source's test rows."""
    forests = fit_forests(features, settings)
    scores_df = with_isolation(
        features.vectors.filter(f"split = 'test' AND source IN {sql_list(forests)}"),
        forests,
    )
    scores_df = materialize(
        scores_df.select("source", "entity_key", "mean_path", "iso_raw"),
        "forest-scores",
    )
    ranges_df = scores_df.groupBy("source").agg(
        F.min("iso_raw").alias("low"), F.max("iso_raw").alias("high")
    )
    scaled_score = min_max_scale(F.col("iso_raw"), F.col("low"), F.col("high"))
    return scores_df.join(F.broadcast(ranges_df), "source").select(
        *scores_df.columns, scaled_score.alias("iso")
    )
