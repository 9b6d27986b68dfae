"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Clamping values far from
a percentile does not change it, so large groups are first bounded using a quantile sketch.
``percentile`` then only has to hold the few distinct values within those bounds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekwatch.functions.literals import typed_literal
from weekwatch.operators.joins import skew_safe_join
from weekwatch.storage.workspace import materialize

MOST_VALUES_PER_GROUP = 50_000

# The sketch error is at most a tenth of a grid cell and the bounds span at most five cells, so
# each pass keeps fewer than 1 in 150 candidate values.
_GRID_CELLS = 1_000
_SKETCH_ACCURACY = 10_000
_SHRINK_PER_PASS = 150


def _narrow_bounds(values: DataFrame, percentile_keys: Sequence[str]) -> DataFrame:
    """Tighten the bounds ``lo`` and ``hi`` around the two values that each percentile is interpolated between."""
    quantile_grid = typed_literal(
        [cell / _GRID_CELLS for cell in range(_GRID_CELLS + 1)], "array<double>"
    )
    candidate_value = F.expr("IF(lo < value AND value < hi, value, NULL)")
    return (
        values.groupBy(*percentile_keys, "lo", "hi")
        .agg(
            F.expr(
                "(count(*) - 1) * (percentile / 100) - count_if(value <= lo) AS position"
            ),
            F.count(candidate_value).alias("undecided"),
            F.percentile_approx(candidate_value, quantile_grid, _SKETCH_ACCURACY).alias(
                "grid"
            ),
        )
        .selectExpr(
            "*",
            f"floor(try_divide(floor(position) * {_GRID_CELLS}, undecided)) - 1 AS below",
            f"ceil(try_divide((ceil(position) + 1) * {_GRID_CELLS}, undecided)) + 1 AS above",
        )
        .selectExpr(
            *percentile_keys,
            f"IF(below >= 0, grid[int(least(below, {_GRID_CELLS}))], lo) AS lo",
            f"IF(above <= {_GRID_CELLS}, grid[int(greatest(above, 0))], hi) AS hi",
        )
    )


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Sequence[float],
    max_group_size: int,
) -> DataFrame:
    """Compute linearly interpolated percentiles (0 to 100) of a finite numeric ``column`` per group.

    Returns the ``group_by`` columns, ``percentile``, ``row_count`` and ``value``. Null values are ignored,
    and the ``group_by`` columns must not be null. ``max_group_size`` is an upper bound on the rows per group:
    each factor of 150 above ``MOST_VALUES_PER_GROUP`` costs one more pass over ``df``.
    """
    percentile_keys = [*group_by, "percentile"]
    percentiles_sql = (
        f"array({', '.join(f'{float(percentile)}D' for percentile in percentiles)})"
    )
    values = df.filter(F.isnotnull(column)).selectExpr(
        *group_by,
        f"explode({percentiles_sql}) AS percentile",
        f"double({column}) AS value",
    )
    bounded = values.selectExpr("*", "double('-inf') AS lo", "double('inf') AS hi")
    while max_group_size > MOST_VALUES_PER_GROUP:
        bounded = skew_safe_join(
            values,
            materialize(_narrow_bounds(bounded, percentile_keys), "brackets"),
            percentile_keys,
        )
        max_group_size /= _SHRINK_PER_PASS

    quantiles_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    index_sql = f"int(array_position({percentiles_sql}, percentile))"
    return bounded.groupBy(*percentile_keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"element_at(percentile(least(greatest(value, lo), hi), {quantiles_sql}), {index_sql}) AS value"
        ),
    )
