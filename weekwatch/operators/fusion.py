"""Score fusion: combine per-source scores into one decision per user-week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.catalog import SOURCES

SCORE_COLUMNS = ("ae_flag", "iso", "ae_err")


def fuse(
    scores: DataFrame,
    sources: Sequence[str] = SOURCES,
    columns: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Return one decision per ``entity_key`` from a score table (source, entity_key, ae_flag, iso, ae_err).

    ``columns`` are pivoted by source, with nulls where a source did not score the key. A key is flagged when
    at least half of the sources that scored it flag it; isolation forests do not vote. The composite score is
    the unweighted mean of all reconstruction errors and isolation forest scores, so a large error dominates.
    """
    pivoted = scores.groupBy("entity_key").agg(
        *(
            F.expr(f"max(IF(source = '{source}', {column}, NULL)) AS {source}_{column}")
            for source in sources
            for column in columns
        )
    )

    def sum_over_sources(template: str) -> str:
        return " + ".join(template.format(source) for source in sources)

    return pivoted.selectExpr(
        "*",
        f"{sum_over_sources('int({}_ae_flag IS NOT NULL)')} AS models_present",
        f"{sum_over_sources('coalesce({}_ae_flag, 0)')} AS votes",
        "int(2 * votes >= models_present) AS fused_flag",
        f"({sum_over_sources('coalesce({0}_ae_err + {0}_iso, 0)')}) / (2 * models_present) AS composite_score",
    )


def fused_sources(decisions: DataFrame) -> list[str]:
    """Return the sources that have score columns in ``decisions``."""
    return [
        column.removesuffix("_ae_flag")
        for column in decisions.columns
        if column.endswith("_ae_flag")
    ]
