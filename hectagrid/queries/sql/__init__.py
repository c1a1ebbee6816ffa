"""Reference queries in plain DuckDB SQL, used to validate query results on a single machine.

Each file contains one ``SELECT`` over the input tables and may reference any other file by name.
The files in ``shared`` are CTEs used by multiple queries.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        name for name, path in _SQL_FILES.items() if path.parent.name != "shared"
    )


def get_query_sql(name: str) -> str:
    """Return the SQL for a query, including the CTEs it depends on."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for each SQL file that ``query`` references, directly or transitively."""
    sql_by_name: dict[str, str] = {}
    pending = _find_referenced_ctes(query)
    while pending:
        name = pending.pop()
        sql_by_name[name] = _SQL_FILES[name].read_text(encoding="utf-8")
        pending += [
            dep
            for dep in _find_referenced_ctes(sql_by_name[name])
            if dep not in sql_by_name
        ]
    sorter = TopologicalSorter(
        {name: _find_referenced_ctes(sql) for name, sql in sql_by_name.items()}
    )
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})"
        for name in sorter.static_order()
    )
    return f"WITH {ctes}\n{query}"


def _find_referenced_ctes(query: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in _SQL_FILES
    ]
