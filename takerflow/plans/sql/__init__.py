"""Reference implementations of the plans, written as DuckDB SQL over the input tables.

Each plan module has a directory here, with one file per plan. The queries favor readability over
performance: they define the expected results that the tests compare the Spark plans against.
Any query can reference the files in ``shared`` as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = sorted(Path(__file__).parent.glob("*/*.sql"))
_SHARED_SQL_FILES = {
    file.stem: file for file in _SQL_FILES if file.parent.name == "shared"
}
_PLAN_SQL_FILES = {
    file.stem: file for file in _SQL_FILES if file.parent.name != "shared"
}


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(_PLAN_SQL_FILES)


def build_statement(plan_name: str) -> str:
    """Build a plan's SQL statement, including the shared CTEs it depends on."""
    query = _PLAN_SQL_FILES[plan_name].read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the shared CTEs that ``sql`` transitively depends on, in dependency order."""
    dependencies: dict[str, str] = {}
    for name, file in _SHARED_SQL_FILES.items():
        if re.search(rf"\b(FROM|JOIN) {name}\b", sql):
            cte_sql = file.read_text()
            dependencies |= _resolve_dependencies(cte_sql) | {name: cte_sql}
    return dependencies
