"""Prepare model input: materialize profiles once, then scale and split them with column expressions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weekwatch.catalog import LOGS, SOURCE_LOGS, Vocabulary, complete_sources
from weekwatch.operators.profiles import as_stacked, counted_profile, profile_of_logs
from weekwatch.operators.reports import log_sizes
from weekwatch.operators.scaling import Scaling, fit_scaling, standardize_features
from weekwatch.operators.splitting import (
    Shuffle,
    SplitSizes,
    plan_split,
    require_enough_rows,
)
from weekwatch.session import concurrently, session_of
from weekwatch.storage.workspace import materialize_parts


@dataclass(frozen=True)
class Features:
    """Stacked profiles with ``z`` and ``split`` columns, plus the fitted scaling parameters and split sizes."""

    vectors: DataFrame
    scalings: Mapping[str, Scaling]
    sizes: Mapping[str, SplitSizes]

    @property
    def sources(self) -> list[str]:
        return list(self.sizes)

    @property
    def most_validation_rows(self) -> int:
        return max(size.validation for size in self.sizes.values())

    def held_out(self) -> DataFrame:
        """Return the validation and test rows."""
        return self.vectors.filter("split != 'train'")

    def require_enough_rows(self) -> "Features":
        """Return ``self``, or raise ``TooFewRowsError`` listing every source with too few rows."""
        require_enough_rows({source: sum(size) for source, size in self.sizes.items()})
        return self


def materialize_profiles(
    spark: SparkSession,
    sources: Sequence[str],
    build_profile: Callable[[str], DataFrame],
) -> DataFrame:
    """Build, stack and materialize each source's profile, so that the events are read only once."""
    return materialize_parts(
        spark,
        sources,
        lambda source: as_stacked(build_profile(source), source),
        "profiles",
    )


def materialize_log_profiles(
    logs: Mapping[str, DataFrame], words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Run ``materialize_profiles`` for every source whose logs are all available."""
    return materialize_profiles(
        session_of(logs),
        complete_sources(logs),
        partial(profile_of_logs, logs, words=words),
    )


def materialize_profiles_and_log_sizes(
    logs: Mapping[str, DataFrame], words: Vocabulary = Vocabulary()
) -> tuple[DataFrame, DataFrame]:
    """Compute the results of ``materialize_log_profiles`` and ``reports.log_sizes`` in a single pass.

    Only logs that belong to no complete source are counted separately. Row counts are computed in the
    aggregation itself, because observed metrics would double-count tasks rerun after an executor is lost.
    """
    sources = complete_sources(logs)
    profiles_df = materialize_parts(
        session_of(logs),
        sources,
        partial(counted_profile, logs, words=words),
        "profiles",
    )
    profiled_logs = [name for source in sources for name in SOURCE_LOGS[source]]
    map_entries = ", ".join(
        f"'{name}', coalesce(sum({name}_records), 0)" for name in profiled_logs
    )
    sizes_df = profiles_df.selectExpr(f"map({map_entries}) AS sizes").selectExpr(
        "explode(sizes) AS (log_name, log_rows)"
    )
    if unprofiled_logs := {
        name: df for name, df in logs.items() if name not in profiled_logs
    }:
        sizes_df = sizes_df.union(log_sizes(unprofiled_logs))
    return (
        profiles_df.filter("in_profile").drop(
            "in_profile", *(f"{name}_records" for name in LOGS)
        ),
        sizes_df,
    )


def materialize_profile_keys(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize only the profiles' ``source`` and ``entity_key`` columns, which avoids computing any features."""

    def select_keys(source: str) -> DataFrame:
        return as_stacked(profile_of_logs(logs, source), source).select(
            "source", "entity_key"
        )

    return materialize_parts(
        session_of(logs), complete_sources(logs), select_keys, "keys"
    )


def prepare_features(
    profiles_df: DataFrame, sources: Sequence[str], shuffle: Shuffle = Shuffle()
) -> Features:
    """Fit and apply the scaling and the train/validation/test split on materialized, stacked profiles."""
    scalings, split = concurrently(
        profiles_df.sparkSession,
        lambda: fit_scaling(profiles_df),
        lambda: plan_split(profiles_df, sources, shuffle),
    )
    return Features(
        profiles_df.withColumns(
            {"z": standardize_features(scalings), "split": split.label()}
        ),
        scalings,
        split.sizes,
    )


def prepare_features_from_logs(
    logs: Mapping[str, DataFrame],
    shuffle: Shuffle = Shuffle(),
    words: Vocabulary = Vocabulary(),
) -> Features:
    """Build, materialize, scale and split the profiles of every source whose logs are all available."""
    return prepare_features(
        materialize_log_profiles(logs, words), complete_sources(logs), shuffle
    )
