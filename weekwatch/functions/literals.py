"""Helpers for embedding literals and expensive expressions in a query plan."""

import json
import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """Quote ``value`` as a SQL string literal. Opening braces are escaped to prevent ``${variable}`` substitution."""
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", value)
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized list of literals for ``IN`` or ``array``. An empty list matches nothing."""
    return f"({', '.join(map(sql_text, values)) or 'NULL'})"


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal (lists, dicts, None) of the given type. The optimizer constant-folds it once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def expr_by_source(expressions: Mapping[str, str]) -> Column:
    """Build a CASE expression that selects the SQL expression for the row's ``source``."""
    when_clauses = " ".join(
        f"WHEN {sql_text(source)} THEN {sql}" for source, sql in expressions.items()
    )
    return F.expr(f"CASE source {when_clauses} END" if when_clauses else "NULL")


def literal_by_source(values: Mapping[str, float]) -> Column:
    """Look up the numeric value for the row's ``source``."""
    return expr_by_source(
        {source: f"{float(value)!r}D" for source, value in values.items()}
    ).cast("double")


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator, for use in ``select`` or ``withColumn``.

    Catalyst inlines a projected expression into every filter on its result. A generator blocks
    that predicate pushdown, so an expensive parse runs only once per row.
    """
    return F.explode(F.array(column))
