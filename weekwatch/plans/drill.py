"""Evaluate detectors without labels by injecting synthetic incidents into copies of the test user-weeks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.models.autoencoder import reconstruction_error
from weekwatch.models.forest import with_isolation
from weekwatch.operators.ordering import rank_all_rows
from weekwatch.operators.scaling import standardize_features
from weekwatch.operators.scoring import baseline_scores, error_thresholds
from weekwatch.plans.features import Features
from weekwatch.plans.settings import Settings
from weekwatch.plans.training import fit_models
from weekwatch.session import small_table, union_all
from weekwatch.storage.workspace import materialize


class Scenario(NamedTuple):
    """A synthetic incident, defined as increments to the unscaled features of one source."""

    name: str
    source: str
    added: Mapping[str, int]


SCENARIOS = (
    Scenario(
        "copying",
        "host",
        {"file_ops": 40, "file_writes": 40, "bytes_total": 500_000_000},
    ),
    Scenario("guessing", "auth", {"auth_events": 6}),
    Scenario("roaming", "auth", {"auth_events": 7, "auth_success": 7, "uniq_dst": 7}),
    Scenario("discontent", "mail", {"emails": 5, "kw_hits": 5}),
)

_UNPIVOT_SCORES_SQL = "stack(3, 'autoencoder', ae_err, 'forest', iso_raw, 'baseline', mean_square) AS (detector, score)"


def area_under_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC ``auc`` per group, with ``is_planted`` rows as the positive class.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting half.
    It is derived from the rank sum of the positives (Mann-Whitney U), so no pairs are generated.
    """
    agg_exprs = (
        "double(count_if(is_planted)) AS n",
        "min(place) AS low",
        "max(place) AS high",
    )
    ties_df = (
        rank_all_rows(scores, [*by, "score", "entity_key"])
        .groupBy(*by, "score")
        .agg(*map(F.expr, agg_exprs))
    )
    u_statistic = "sum(n * (low + high) / 2) - sum(n) * (min(low) + (sum(n) - 1) / 2)"
    return ties_df.groupBy(*by).agg(
        F.expr(
            f"try_divide({u_statistic}, sum(n) * (sum(high - low + 1) - sum(n))) AS auc"
        )
    )


def _inject_scenario(features: Features, scenario: Scenario) -> DataFrame:
    test_df = features.vectors.filter(
        (F.col("split") == "test") & (F.col("source") == scenario.source)
    )
    return (
        test_df.withColumns(
            {
                name: F.col(name) + increment
                for name, increment in scenario.added.items()
            }
        )
        .withColumn(
            "success_rate",
            F.expr("coalesce(try_divide(auth_success, auth_events), success_rate)"),
        )
        .withColumns(
            {
                "z": standardize_features(features.scalings),
                "scenario": F.lit(scenario.name),
            }
        )
    )


def planted_incident_drill(
    features: Features,
    settings: Settings = Settings(),
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Compute recall, precision and AUC per scenario for the autoencoder, isolation forest and untrained baseline.

    Injected rows are never used for fitting. Each detector's alert threshold is a percentile of its own
    validation scores.
    """
    models = fit_models(features, settings)
    combined_df = union_all(
        [
            features.held_out(),
            *(_inject_scenario(features, scenario) for scenario in scenarios),
        ]
    )
    wide_df = with_isolation(baseline_scores(combined_df), models.forests)
    wide_df = wide_df.withColumn("ae_err", reconstruction_error(models.networks))
    scores_df = materialize(
        wide_df.selectExpr(
            "source", "entity_key", "split", "scenario", _UNPIVOT_SCORES_SQL
        ),
        "drill-scores",
    )
    thresholds_df = error_thresholds(
        scores_df.withColumnRenamed("score", "ae_err"),
        [settings.percentile],
        ["source", "detector"],
        features.most_validation_rows,
    )

    scenarios_df = small_table(
        scores_df.sparkSession,
        [scenario[:2] for scenario in scenarios],
        "scenario string, source string",
    )
    original_df = (
        scores_df.filter("split = 'test' AND scenario IS NULL")
        .drop("scenario")
        .join(F.broadcast(scenarios_df), "source")
    )
    injected_df = scores_df.filter("scenario IS NOT NULL").withColumn(
        "is_planted", F.lit(True)
    )
    labelled_df = injected_df.unionByName(
        original_df.withColumn("is_planted", F.lit(False))
    )
    group_keys = ["scenario", "detector"]
    return (
        labelled_df.join(F.broadcast(thresholds_df), ["source", "detector"])
        .groupBy(*group_keys, "source", "threshold")
        .agg(
            F.expr("count_if(is_planted) AS planted"),
            F.expr("count_if(is_planted AND score > threshold) AS hits"),
            F.expr("count_if(NOT is_planted AND score > threshold) AS false_alarms"),
        )
        .selectExpr(
            "*",
            "hits / planted AS alert_recall",
            "try_divide(hits, hits + false_alarms) AS alert_precision",
        )
        .join(area_under_curve(labelled_df, group_keys), group_keys)
    )
