"""Trends in rule hits over time and across users.

Window partitions hold the weeks of one user or one tactic, so their size is bounded by the number of weeks.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekwatch.catalog import USER_WEEK_KEYS
from weekwatch.functions.literals import typed_literal
from weekwatch.operators.ordering import rank_all_rows
from weekwatch.operators.rules import RULES, Rule, fired_labels, indicators_by


def tactic_weekly_trend(
    indicators_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count users per week and tactic, with their share of active users and the previous week's count."""
    conditions = indicators_by("tactic", rules)
    counts = F.expr(
        f"array({', '.join(f'count_if({condition})' for condition in conditions.values())})"
    )
    weekly_df = indicators_df.groupBy("week_start").agg(
        F.count("*").alias("active_users"),
        F.map_from_arrays(
            typed_literal(list(conditions), "array<string>"), counts
        ).alias("tactics"),
    )
    previous_week_window = (
        Window.partitionBy("tactic")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_df.select(
            "week_start", F.explode("tactics").alias("tactic", "users"), "active_users"
        )
        .filter("users > 0")
        .withColumn("share", F.expr("users / active_users"))
        .withColumn(
            "previous_users",
            F.coalesce(F.max("users").over(previous_week_window), F.lit(0)),
        )
    )


def indicator_cooccurrence(
    indicators_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute individual and joint hit counts and Jaccard similarity for every rule pair in one aggregation."""
    rule_names = sorted(rule.name for rule in rules)
    pairs = ", ".join(
        f"""struct('{a}' AS indicator_a, '{b}' AS indicator_b, count_if({a}) AS a_count,
                   count_if({b}) AS b_count, count_if({a} AND {b}) AS both_count)"""
        for a, b in combinations(rule_names, 2)
    )
    return (
        indicators_df.selectExpr(f"array({pairs}) AS pairs")
        .selectExpr("inline(pairs)")
        .withColumn(
            "jaccard", F.expr("try_divide(both_count, a_count + b_count - both_count)")
        )
    )


def indicator_streaks(
    indicators_df: DataFrame, rules: Sequence[Rule] = RULES, min_weeks: int = 2
) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive calendar weeks in which a user triggers the same rule."""
    indicator = F.explode(fired_labels("name", rules)).alias("indicator")
    hit_number = F.row_number().over(
        Window.partitionBy("user_name", "indicator").orderBy("week_start")
    )
    return (
        indicators_df.select(*USER_WEEK_KEYS, indicator)
        .withColumn("streak", F.unix_date("week_start") - 7 * hit_number)
        .groupBy("user_name", "indicator", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.expr("int(count(*)) AS weeks"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("streak")
    )


def user_watchlist(
    indicators_df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Rank all tagged users by peak weekly tag count, then by number of tagged weeks."""
    tag_count = " + ".join(
        f"int({condition})" for condition in indicators_by("tag", rules).values()
    )
    # A single numeric key ranks weeks by most tags, then earliest date, avoiding a sort-based aggregation.
    peak_week_key = "tag_count * 10000000L - unix_date(week_start)"
    users_df = (
        indicators_df.withColumn("tag_count", F.expr(tag_count))
        .groupBy("user_name")
        .agg(
            F.expr("count(*) AS active_weeks"),
            F.expr("count_if(tag_count > 0) AS tagged_weeks"),
            F.expr("max(tag_count) AS peak_tags"),
            F.expr(f"max_by(week_start, {peak_week_key}) AS peak_week"),
            *(F.expr(f"bool_or({rule.name}) AS {rule.name}") for rule in rules),
        )
    )
    tactics = fired_labels("tactic", rules).alias("tactics")
    tagged_df = users_df.filter("tagged_weeks > 0").select(
        "user_name", "active_weeks", "tagged_weeks", tactics, "peak_tags", "peak_week"
    )
    return rank_all_rows(
        tagged_df, [F.desc("peak_tags"), F.desc("tagged_weeks"), "user_name"]
    )
