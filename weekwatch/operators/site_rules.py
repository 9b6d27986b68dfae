"""Tag user-weeks using a site-specific rule table with one comparison per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import ALL_FEATURES
from weekwatch.operators.joins import skew_safe_join
from weekwatch.operators.profiles import feature_values
from weekwatch.operators.rules import NO_LABEL

COMPARISONS = (">=", ">", "<=", "<")

_RULE_VALIDATION_SQL = f"""
    CASE WHEN rule_name IS NULL THEN 'no_rule_name'
         WHEN (feature IN {ALL_FEATURES}) IS NOT TRUE THEN 'unknown_feature'
         WHEN (comparison IN {COMPARISONS}) IS NOT TRUE THEN 'unknown_comparison'
         WHEN threshold IS NULL OR isnan(threshold) THEN 'no_threshold' END"""


def check_site_rules(site_rules: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each rule's validation error, or null if the rule is valid."""
    return site_rules.withColumn("problem", F.expr(_RULE_VALIDATION_SQL))


def ignored_site_rules(site_rules: DataFrame) -> DataFrame:
    """Return the rules that fail validation, each with its ``problem``."""
    return check_site_rules(site_rules).filter("problem IS NOT NULL")


def site_rule_firings(stacked: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return one row per user-week and distinct valid rule that fires for it, with the rule's ``tag``."""
    labels_sql = ", ".join(
        f"coalesce({label}, '{NO_LABEL}')"
        for label in ("tactic", "technique", "tech_id")
    )
    tag_sql = f"format_string('%s | %s (%s)', {labels_sql})"
    valid_rules = (
        check_site_rules(site_rules)
        .filter("problem IS NULL")
        .selectExpr(
            "feature", "comparison", "threshold", "rule_name", f"{tag_sql} AS tag"
        )
        .distinct()
    )
    when_clauses = " ".join(
        f"WHEN '{comparison}' THEN value {comparison} threshold"
        for comparison in COMPARISONS
    )
    values = feature_values(stacked, ["user_name", "entity_key"])
    return skew_safe_join(values, valid_rules, ["feature"]).filter(
        f"CASE comparison {when_clauses} END"
    )


def site_rule_tags(stacked: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return the fired rule names and tags for each user-week that matches at least one valid rule."""
    return (
        site_rule_firings(stacked, site_rules)
        .groupBy("entity_key")
        .agg(
            F.expr("sort_array(collect_set(rule_name)) AS rule_names"),
            F.expr("sort_array(collect_set(tag)) AS tags"),
        )
    )
