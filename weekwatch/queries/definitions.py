"""Reference SQL (DuckDB dialect) defining each query's expected result, not optimized for scale.

The tests compare query output against these definitions. ``sql/NAME.sql`` may reference the tables and any
other definition by name. Names starting with an underscore are shared CTEs rather than queries.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in files
    }


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(name for name in _load_sql_definitions() if not name.startswith("_"))


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_definitions()[name])
        if table in _load_sql_definitions()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*_resolve_dependencies(table), table)
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_definitions()[cte_name]}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
