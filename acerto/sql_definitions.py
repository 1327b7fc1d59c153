"""Reference SQL definitions of the jobs, used to validate their results with DuckDB.

Each `.sql` file is stored next to the job it describes and is written for clarity, not for scale. A
`-- Uses: a, b` line declares dependencies on other definitions, which it queries as tables.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build the named definition as a single SQL statement over the input tables."""
    return prepend_definitions(_text(name))


def prepend_definitions(query: str) -> str:
    """Return the query with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for line in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency, _text(dependency))
        ctes[name] = sql

    add_cte("answer", query)
    clauses = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM answer"


@cache
def _text(name: str) -> str:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
