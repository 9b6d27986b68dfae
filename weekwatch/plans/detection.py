"""Main detection job: build profiles, train and score models, then fuse, explain and report the decisions."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import LOGS, SOURCES, complete_sources
from weekwatch.models.autoencoder import TrainingRun, history_table
from weekwatch.operators import reports
from weekwatch.operators.fusion import fuse
from weekwatch.operators.identities import person_profile, stored_renames
from weekwatch.operators.profiles import feature_vector
from weekwatch.operators.rules import RULES, explain, scored_evidence
from weekwatch.operators.scoring import calibrate, flag_scores
from weekwatch.plans.features import (
    Features,
    prepare_features,
    materialize_profiles_and_log_sizes,
    materialize_profiles,
)
from weekwatch.plans.intake import find_uploads, take_in
from weekwatch.plans.settings import Settings
from weekwatch.plans.training import fit_models, score_held_out_rows
from weekwatch.session import concurrently, for_each, session_of, small_table, union_all
from weekwatch.sources.events import resolve_columns
from weekwatch.sources.uploads import Uploads, unpack_uploads
from weekwatch.storage.exports import publish, write_export, write_exports
from weekwatch.storage.files import list_entry_names
from weekwatch.storage.workspace import new_scratch_path, materialize

DECISIONS_EXPORT = "fused_decisions"
MAPPING_EXPORT = "attack_mapping"
MAPPING_SCHEMA = ", ".join(
    [
        "entity_key string",
        *(
            f"{source}_ae_flag int, {source}_iso double, {source}_ae_err double"
            for source in SOURCES
        ),
        "models_present int, votes int, fused_flag int, composite_score double",
        *(f"{rule.name} boolean" for rule in RULES),
        "tags array<string>",
    ]
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Detection:
    """The result of a detection run. ``explained`` is None if explanations were not requested."""

    features: Features
    trainings: list[TrainingRun]
    thresholds: Mapping[str, float]
    log_rows: DataFrame
    missing_logs: list[str]
    scores: DataFrame
    decisions: DataFrame
    explained: DataFrame | None

    def reports(self) -> dict[str, Callable[[], DataFrame]]:
        """Return the report builders by name. Each query is planned only when its builder is called."""
        builders = {
            "run_summary": partial(
                reports.run_summary, self.log_rows, self.features.sizes, self.thresholds
            ),
            "training_losses": partial(
                history_table, self.decisions.sparkSession, self.trainings
            ),
            "anomaly_rate": partial(reports.anomaly_rate, self.decisions),
            "score_histograms": partial(
                reports.score_histograms, self.scores, self.thresholds
            ),
            "score_density_grid": partial(reports.score_density_grid, self.scores),
        }
        if self.explained is None:
            return builders | {
                "top_anomalies": partial(reports.top_anomalies, self.decisions)
            }
        return builders | {
            "top_tagged_anomalies": partial(
                reports.top_tagged_anomalies, self.explained
            ),
            "top_tags": partial(reports.top_tags, self.explained),
        }

    def profile_rows(self) -> DataFrame:
        """Return each source's user-weeks with features and split, joining scores and decisions onto test rows."""
        profiles_df = self.features.vectors.select(
            "source", "entity_key", feature_vector().alias("features"), "split"
        )
        decisions_df = self.decisions if self.explained is None else self.explained
        decision_cols = [
            name
            for name in ("fused_flag", "composite_score", "tags")
            if name in decisions_df.columns
        ]
        scored_df = profiles_df.filter("split = 'test'").join(
            self.scores, ["source", "entity_key"]
        )
        test_df = scored_df.join(
            decisions_df.select("entity_key", *decision_cols), "entity_key"
        )
        return union_all([profiles_df.filter("split != 'test'"), test_df])

    def write(self, output_folder: str) -> None:
        """Export the decisions, their explanations and the reports as CSV, and ``publish`` them once all are written.

        Raises ``FileExistsError`` if this run has no tags but the folder holds tags from an earlier run,
        to avoid leaving stale tags alongside the new decisions.
        """
        spark = self.decisions.sparkSession
        exports = {DECISIONS_EXPORT: lambda: self.decisions, **self.reports()}
        existing_entries = list_entry_names(spark, output_folder)
        if self.explained is not None:
            exports[MAPPING_EXPORT] = lambda: self.explained
        elif MAPPING_EXPORT in existing_entries:
            raise FileExistsError(
                f"{output_folder} holds the tags of an earlier run, which this one cannot replace."
            )
        if "top_anomalies" in existing_entries:
            exports["top_anomalies"] = partial(reports.top_anomalies, self.decisions)
        for_each(
            spark,
            exports,
            lambda name: write_export(exports[name](), output_folder, name),
        )
        publish(spark, output_folder, [*exports, "quarantine", "ambiguous_times"])


def export_mapping(explained_df: DataFrame, output_folder: str) -> bool:
    """Export explained decisions. Returns False, and writes nothing, if there are none."""
    if explained_df.isEmpty():
        return False
    write_export(explained_df, output_folder, MAPPING_EXPORT)
    return True


def _missing_logs(available_logs: Collection[str]) -> list[str]:
    missing_logs = [name for name in LOGS if name not in available_logs]
    if missing_logs:
        sources = ", ".join(complete_sources(available_logs)) or "none"
        logger.warning(
            "Missing logs: %s. Sources to score: %s.", ", ".join(missing_logs), sources
        )
    return missing_logs


def _decide(
    profiles_df: DataFrame,
    log_sizes_df: DataFrame,
    missing_logs: list[str],
    settings: Settings,
    explaining: bool,
) -> Detection:
    """Train, score and fuse decisions from the materialized profiles of sources with no missing logs."""
    sources = complete_sources(LOGS.keys() - missing_logs)
    features = prepare_features(profiles_df, sources, settings.shuffle)
    models = fit_models(features, settings)
    raw_scores_df = score_held_out_rows(features, models)
    calibration = calibrate(
        raw_scores_df, settings.percentile, features.most_validation_rows
    )
    for source, sizes in features.sizes.items():
        logger.info(
            "Source %s: %s, threshold %g.",
            source,
            sizes,
            calibration.thresholds[source],
        )

    scores_df = flag_scores(raw_scores_df, calibration)
    fused_df = fuse(scores_df, sources)
    result_df = (
        explain(fused_df, scored_evidence(features.vectors), settings.rules)
        if explaining
        else fused_df
    )
    result_df = materialize(result_df, "decisions")
    return Detection(
        features=features,
        trainings=models.trainings,
        thresholds=calibration.thresholds,
        log_rows=log_sizes_df,
        missing_logs=missing_logs,
        scores=scores_df,
        decisions=result_df.select(fused_df.columns),
        explained=result_df if explaining else None,
    )


def detect(
    logs: Mapping[str, DataFrame],
    settings: Settings = Settings(),
    explaining: bool = False,
    per_person: bool = False,
) -> Detection | None:
    """Score and fuse any subset of the five logs, keyed by log name. Returns None if no source is complete.

    ``per_person`` resolves identities across the logs first, so that a person's aliases are scored
    and fused together. Raises ``LogSchemaError`` for a log without a user or time column, and
    ``TooFewRowsError`` for a source with fewer than ten user-weeks.
    """
    for name, df in logs.items():
        resolve_columns(LOGS[name], df.columns)
    missing_logs = _missing_logs(logs)
    if not complete_sources(logs):
        return None
    if not per_person:
        return _decide(
            *materialize_profiles_and_log_sizes(logs, settings.words),
            missing_logs,
            settings,
            explaining,
        )
    build_profile = partial(
        person_profile,
        logs,
        stored_renames(logs, settings.firm_domain),
        words=settings.words,
    )
    profiles_df = materialize_profiles(
        session_of(logs), complete_sources(logs), build_profile
    )
    return _decide(
        profiles_df, reports.log_sizes(logs), missing_logs, settings, explaining
    )


def detect_and_explain(
    logs: Mapping[str, DataFrame],
    output_folder: str,
    settings: Settings = Settings(),
    per_person: bool = False,
) -> Detection | None:
    """Run ``detect`` with indicators and tags, and export the results to ``output_folder``.

    Nothing is written if no source is complete.
    """
    detection = detect(logs, settings, explaining=True, per_person=per_person)
    if detection is not None:
        detection.write(output_folder)
    return detection


def detect_and_explain_uploads(
    uploads: Uploads, output_folder: str, settings: Settings = Settings()
) -> Detection | None:
    """Run the ``detect_and_explain`` pipeline on uploads, which ``find_uploads`` gets from tables or a folder.

    Corrupt archives, rejected files and invalid records are exported to 'quarantine' with the rejection reason.
    """
    return detect_and_explain_files(unpack_uploads(uploads), output_folder, settings)


def detect_and_explain_folder(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    settings: Settings = Settings(),
) -> Detection | None:
    """Run ``detect_and_explain_uploads`` on a folder of CSV files and ZIP archives of any name, size and number."""
    return detect_and_explain_uploads(
        find_uploads(spark, folder), output_folder, settings
    )


def detect_and_explain_files(
    files: DataFrame, output_folder: str, settings: Settings = Settings()
) -> Detection | None:
    """Run the ``detect_and_explain_uploads`` pipeline on already extracted files, such as those in a staging area."""
    spark = files.sparkSession
    intake = take_in(
        files,
        new_scratch_path(spark, "intake"),
        settings.time_formats,
        settings.infer_times,
    )
    sizes, _ = concurrently(
        spark,
        intake.log_sizes().collect,
        lambda: write_exports(intake.reports(), output_folder),
    )
    available_logs = [row.log_name for row in sizes]
    missing_logs = _missing_logs(available_logs)
    if not complete_sources(available_logs):
        return None
    log_sizes_df = small_table(spark, sizes, "log_name string, log_rows bigint")
    profiles_df = materialize_profiles(
        spark,
        complete_sources(available_logs),
        partial(intake.profile, words=settings.words),
    )
    detection = _decide(
        profiles_df, log_sizes_df, missing_logs, settings, explaining=True
    )
    detection.write(output_folder)
    return detection
