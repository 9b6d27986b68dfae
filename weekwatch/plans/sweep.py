"""Out-of-fold scoring of every user-week using ten-fold cross-validation.

Each (source, fold) pair is scored as a separate source, so all thirty share the same Spark jobs. A source's ten
networks train on a single packed copy of its rows.
"""

from collections.abc import Mapping
from functools import partial
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import FOLD_SEPARATOR, complete_sources
from weekwatch.functions.literals import expr_by_source
from weekwatch.models.autoencoder import Holdout, history_table, train_on_parts
from weekwatch.models.forest import is_sample_candidate
from weekwatch.operators.fusion import SCORE_COLUMNS, fuse
from weekwatch.operators.ordering import rank_all_rows
from weekwatch.operators.profiles import combine_profiles
from weekwatch.operators.rules import explain
from weekwatch.operators.scoring import calibrate, flag_scores
from weekwatch.operators.splitting import Shuffle, SplitSizes
from weekwatch.plans.features import Features, prepare_features_from_logs
from weekwatch.plans.settings import Settings
from weekwatch.plans.training import Models, fit_forests, score_held_out_rows
from weekwatch.session import concurrently, for_each, session_of, small_table
from weekwatch.storage.exports import write_export
from weekwatch.storage.workspace import materialize

FOLDS = 10


class Folds:
    """Round-robin split of each source's rows into ``FOLDS`` parts.

    Fold n tests on part n, validates on the next part and trains on the rest.
    """

    def __init__(self, features: Features, shuffle: Shuffle):
        row_counts = {
            source: sum(features.sizes[source]) for source in sorted(features.sizes)
        }
        rank_offsets = zip(
            row_counts, accumulate(row_counts.values(), initial=1), strict=False
        )
        ranked_df = rank_all_rows(
            features.vectors.select("source", "entity_key", "z"),
            ["source", shuffle.position()],
        )
        part_col = (
            F.col("place")
            - expr_by_source({source: f"{offset}L" for source, offset in rank_offsets})
        ) % FOLDS
        self._rows = ranked_df.withColumn("part", part_col)
        self._scalings = features.scalings
        self._holdouts: dict[str, Holdout] = {}
        self._sizes: dict[str, SplitSizes] = {}
        for source, fold in product(row_counts, range(FOLDS)):
            fold_name, holdout = f"{source}{FOLD_SEPARATOR}{fold}", Holdout(
                source, (fold + 1) % FOLDS, fold
            )
            validation_size, test_size = (
                len(range(part, row_counts[source], FOLDS))
                for part in (holdout.validation, holdout.test)
            )
            self._holdouts[fold_name] = holdout
            self._sizes[fold_name] = SplitSizes(
                row_counts[source] - validation_size - test_size,
                validation_size,
                test_size,
            )

    def as_sources(self, df: DataFrame | None = None, copies: int = FOLDS) -> Features:
        """Replicate rows so that each fold is a separate source. Copy 0 is test, copy 1 validation, the rest train."""
        replicated_df = (self._rows if df is None else df).selectExpr(
            "*", f"explode(sequence(0, {copies - 1})) AS copy"
        )
        source_expr = (
            f"concat(source, '{FOLD_SEPARATOR}', pmod(part - copy, {FOLDS})) AS source"
        )
        split_expr = "CASE copy WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split"
        return Features(
            replicated_df.selectExpr(source_expr, "entity_key", "z", split_expr),
            self._scalings,
            self._sizes,
        )

    def fit(self, settings: Settings) -> Models:
        """Fit the models for every fold. Only the few rows that a tree might sample are replicated per fold."""
        min_train_sizes = {
            self._holdouts[fold_name].source: sizes.train
            for fold_name, sizes in self._by_falling_size()
        }
        sample_candidates = self.as_sources(
            self._rows.filter(is_sample_candidate(min_train_sizes, settings.forest))
        )
        train_networks = partial(
            train_on_parts,
            self._rows,
            self._holdouts,
            self._sizes,
            [settings.autoencoder],
        )
        return Models(
            *concurrently(
                self._rows.sparkSession,
                train_networks,
                partial(fit_forests, sample_candidates, settings),
            )
        )

    def _by_falling_size(self) -> list[tuple[str, SplitSizes]]:
        return sorted(self._sizes.items(), key=lambda item: -item[1].train)


def _with_fold_column(df: DataFrame) -> DataFrame:
    source_col, fold_col = (
        F.split_part("source", F.lit(FOLD_SEPARATOR), F.lit(position))
        for position in (1, 2)
    )
    return df.select(
        source_col.alias("source"),
        fold_col.cast("int").alias("fold"),
        *df.drop("source").columns,
    )


def sweep_all_user_weeks(
    logs: Mapping[str, DataFrame], output_folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return a fused, tagged decision for every user-week, with the fold in which each source scored it.

    Exports 'tagged_decisions', plus 'thresholds' and 'training_losses' by source and fold. Raises
    ``TooFewRowsError`` if a source has fewer than ten user-weeks.
    """
    spark = session_of(logs)
    features = prepare_features_from_logs(
        logs, settings.shuffle, settings.words
    ).require_enough_rows()
    folds = Folds(features, settings.shuffle)
    models = folds.fit(settings)
    held_out = folds.as_sources(copies=2)
    raw_scores_df = score_held_out_rows(held_out, models)
    calibration = calibrate(
        raw_scores_df, settings.percentile, held_out.most_validation_rows
    )
    fused_df = fuse(
        _with_fold_column(flag_scores(raw_scores_df, calibration)),
        complete_sources(logs),
        ("fold", *SCORE_COLUMNS),
    )
    tagged_df = explain(
        fused_df, combine_profiles(features.vectors, by=["entity_key"]), settings.rules
    )
    exports = {
        "tagged_decisions": materialize(
            tagged_df.select(*fused_df.columns, "tags"), "decisions"
        ),
        "thresholds": _with_fold_column(
            small_table(
                spark, calibration.thresholds.items(), "source string, threshold double"
            )
        ),
        "training_losses": _with_fold_column(history_table(spark, models.trainings)),
    }
    for_each(
        spark, exports, lambda name: write_export(exports[name], output_folder, name)
    )
    return exports["tagged_decisions"]
