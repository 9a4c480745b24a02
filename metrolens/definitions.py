"""Reference SQL definitions of job results, in the DuckDB dialect.

A ``.sql`` file next to a job's code computes the same result directly from the input tables.
It documents the job and lets the tests check Spark against an independent engine. A definition can
declare dependencies on others with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _find_sql_files()


def get_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained query."""
    return with_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(query: str) -> str:
    """Return ``query`` with its direct and transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                definition = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                dependencies[name] = definition

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in {**dependencies, "final_result": query + "\n"}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM final_result"
