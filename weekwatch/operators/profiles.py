"""Weekly profiles: one row of features per user and calendar week, built from weekly metric totals."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import (
    ALL_FEATURES,
    FEATURES,
    LOGS,
    SOURCE_LOGS,
    USER_WEEK_KEYS,
    Vocabulary,
    complete_sources,
    feature_type,
)
from weekwatch.functions.literals import expr_by_source, sql_list
from weekwatch.functions.times import entity_key
from weekwatch.operators.tallies import (
    compute_log_metrics_with_counts,
    compute_event_metrics,
    compute_log_metrics,
    aggregate_weekly_totals,
)
from weekwatch.session import for_each, session_of, union_all

# A user-week is present in a source if this total is not null. File and device events alone do not count.
_PRESENCE_COLUMNS = {"host": "logon_rows", "auth": "auth_events", "mail": "messages"}

# Features that are not simply the total of the metric with the same name. If an export has no
# host column, each of its events counts as a distinct host.
_DERIVED_FEATURES = {
    "unique_pcs": "pcs + unnamed_pcs",
    "uniq_src": "src_hosts + unnamed_src_hosts",
    "uniq_dst": "dst_hosts + unnamed_dst_hosts",
    "success_rate": "try_divide(auth_success, auth_events)",
    "mean_len": "try_divide(body_chars, messages)",
}


def _feature_sql(name: str) -> str:
    return f"coalesce({_DERIVED_FEATURES.get(name, name)}, 0)"


def features_from_totals(totals: DataFrame, features: Iterable[str]) -> DataFrame:
    """Compute the given features for each user-week, defaulting nulls to 0."""
    return totals.selectExpr(
        *USER_WEEK_KEYS, *(f"{_feature_sql(name)} AS {name}" for name in features)
    )


def combined_from_totals(totals: DataFrame) -> DataFrame:
    """Compute all eighteen features from the totals of all logs, with nulls where a source lacks the user-week."""
    feature_exprs = (
        f"nvl2({_PRESENCE_COLUMNS[source]}, {_feature_sql(name)}, NULL) AS {name}"
        for source, names in FEATURES.items()
        for name in names
    )
    return totals.filter(
        f"coalesce({', '.join(_PRESENCE_COLUMNS.values())}) IS NOT NULL"
    ).selectExpr(*USER_WEEK_KEYS, *feature_exprs)


def profile_from_totals(totals: DataFrame, source: str) -> DataFrame:
    """Build a source's profile from weekly totals. The host profile includes only user-weeks in the logon log."""
    return features_from_totals(
        totals.filter(f"{_PRESENCE_COLUMNS[source]} IS NOT NULL"), FEATURES[source]
    )


def profile_from_events(
    events: DataFrame, source: str, words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Build a source's profile from the typed events of its logs."""
    return profile_from_totals(
        aggregate_weekly_totals(
            compute_event_metrics(events, SOURCE_LOGS[source], words)
        ),
        source,
    )


def profile_of_logs(
    logs: Mapping[str, DataFrame], source: str, words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Build a source's profile from its log tables."""
    source_logs = {name: logs[name] for name in SOURCE_LOGS[source]}
    return profile_from_totals(
        aggregate_weekly_totals(compute_log_metrics(source_logs, words)), source
    )


def activity_without_logon(
    logs: Mapping[str, DataFrame], words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Return user-weeks with file or device activity but no logon rows, which the host profile excludes."""
    totals = aggregate_weekly_totals(
        compute_log_metrics({name: logs[name] for name in SOURCE_LOGS["host"]}, words)
    )
    features = ["file_ops", "file_writes", "bytes_total", "usb_events", "usb_mounts"]
    return features_from_totals(totals.filter("logon_rows IS NULL"), features)


def as_stacked(
    profile: DataFrame, source: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert a profile to the shared stacked schema, so operators can process all sources in one pass.

    The result has ``source``, the user-week keys, ``entity_key`` and all eighteen features. Features
    of other sources are null.
    """
    feature_exprs = (
        name if name in FEATURES[source] else f"{feature_type(name)}(NULL) AS {name}"
        for name in ALL_FEATURES
    )
    keyed_profile = profile.withColumn("entity_key", entity_key())
    return keyed_profile.selectExpr(
        f"'{source}' AS source",
        *USER_WEEK_KEYS,
        "entity_key",
        *feature_exprs,
        *extra_columns,
    )


def counted_profile(
    logs: Mapping[str, DataFrame], source: str, words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Build a source's stacked profile with ``<log>_records`` columns that count every input row.

    Input rows outside the profile's user-weeks are counted in extra rows where ``in_profile`` is false.
    """
    totals = aggregate_weekly_totals(
        compute_log_metrics_with_counts(
            {name: logs[name] for name in SOURCE_LOGS[source]}, words
        )
    )
    profile = totals.withColumns(
        {name: F.expr(_feature_sql(name)) for name in FEATURES[source]}
    )
    count_exprs = [
        (
            f"{name}_records"
            if name in SOURCE_LOGS[source]
            else f"bigint(NULL) {name}_records"
        )
        for name in LOGS
    ]
    in_profile = " AND ".join(
        f"{column} IS NOT NULL"
        for column in (*USER_WEEK_KEYS, _PRESENCE_COLUMNS[source])
    )
    return as_stacked(profile, source, [*count_exprs, f"{in_profile} AS in_profile"])


def stacked_profiles(
    logs: Mapping[str, DataFrame], words: Vocabulary = Vocabulary()
) -> DataFrame:
    """Union the stacked profiles of every source whose logs are all available."""

    def build_stacked_profile(source: str) -> DataFrame:
        return as_stacked(profile_of_logs(logs, source, words), source)

    return union_all(
        for_each(
            session_of(logs), complete_sources(logs), build_stacked_profile
        ).values()
    )


def combine_profiles(
    stacked: DataFrame, by: Sequence[str] = (*USER_WEEK_KEYS, "entity_key")
) -> DataFrame:
    """Merge stacked profiles into one wide row per user-week, with null features for missing sources."""
    return stacked.groupBy(*by).agg(
        *(F.expr(f"max({name}) AS {name}") for name in ALL_FEATURES)
    )


def split_by_source(combined: DataFrame) -> DataFrame:
    """Explode each combined profile row into one row per ``source`` present, the format the models score."""
    present_sources_sql = ", ".join(
        f"nvl2({names[0]}, '{source}', NULL)" for source, names in FEATURES.items()
    )
    return combined.withColumn(
        "source", F.expr(f"explode(array_compact(array({present_sources_sql})))")
    )


def feature_vector() -> Column:
    """Return the features of a stacked row's source as an array of doubles."""
    return expr_by_source(
        {
            source: f"CAST(array({', '.join(names)}) AS array<double>)"
            for source, names in FEATURES.items()
        }
    )


def feature_names() -> Column:
    """Return the feature names in the same order as ``feature_vector``."""
    return expr_by_source(
        {source: f"array{sql_list(names)}" for source, names in FEATURES.items()}
    )


def feature_values(stacked: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot stacked profiles to long format: ``source``, ``feature`` and ``value``."""
    pairs = F.arrays_zip(
        feature_names().alias("feature"), feature_vector().alias("value")
    )
    return stacked.select("source", *extra_columns, F.inline(pairs))
