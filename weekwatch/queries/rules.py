"""Queries that evaluate the behaviour rules on every user-week and summarize the hits."""

from pyspark.sql import DataFrame, SparkSession

from weekwatch.operators import rules, site_rules, trends
from weekwatch.operators.profiles import combine_profiles, stacked_profiles
from weekwatch.sources.tables import read_logs, read_table
from weekwatch.storage.exports import write_export
from weekwatch.storage.workspace import new_scratch_path


def _compute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.with_indicators(
        combine_profiles(stacked_profiles(read_logs(spark, data_dir)))
    )


def threat_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the eleven behaviour rules on every user-week."""
    return _compute_indicators(spark, data_dir).select(
        "entity_key", *(rule.name for rule in rules.RULES)
    )


def attack_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user-week's triggered indicators to attack tactic and technique tags."""
    return rules.with_tags(_compute_indicators(spark, data_dir)).select(
        "entity_key", "tags"
    )


def site_rule_tags(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tag user-weeks using the site's custom rule table. Invalid rule rows are exported as 'ignored_rules'."""
    rules_df = read_table(spark, data_dir, "site_rules")
    write_export(
        site_rules.ignored_site_rules(rules_df),
        folder or new_scratch_path(spark, "output"),
        "ignored_rules",
    )
    return site_rules.site_rule_tags(
        stacked_profiles(read_logs(spark, data_dir)), rules_df
    )


def tactic_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per tactic and week, with a week-over-week comparison."""
    return trends.tactic_weekly_trend(_compute_indicators(spark, data_dir))


def indicator_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rule co-occurrence to find redundant or noisy rules."""
    return trends.indicator_cooccurrence(_compute_indicators(spark, data_dir))


def indicator_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who trigger the same rule in consecutive weeks."""
    # Each built-in rule reads a single source, so the source profiles do not need to be combined first.
    return trends.indicator_streaks(
        rules.with_indicators(stacked_profiles(read_logs(spark, data_dir)))
    )


def user_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tagged users by the breadth and frequency of their rule hits."""
    return trends.user_watchlist(_compute_indicators(spark, data_dir))


def alert_evidence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log rows behind every triggered indicator, for case review."""
    return rules.evidence_events(read_logs(spark, data_dir))
