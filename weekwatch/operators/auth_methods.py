"""Authentication method statistics, based on a column that the profiles do not use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import USER_WEEK_KEYS
from weekwatch.sources.events import to_log_events, with_user_week


def auth_methods_weekly(auth_df: DataFrame, method_col: str = "auth_type") -> DataFrame:
    """Count ``attempts`` and ``successes`` per user-week and ``method_col``, including null methods.

    Used to investigate brute-force alerts, where failed passwords and expired tickets mean different things.
    """
    events = with_user_week(to_log_events(auth_df, "auth", keep=[method_col]))
    counts = F.count("*").alias("attempts"), F.expr(
        "count_if(success = 1) AS successes"
    )
    return events.groupBy(*USER_WEEK_KEYS, method_col).agg(*counts)
