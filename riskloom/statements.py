"""Reference SQL for the jobs whose results can be expressed in SQL.

Each statement is stored in the `sql` directory next to its job, uses the DuckDB dialect and is not optimised for
scale. The statements specify exactly what each job returns, and the tests compare job output against them.
A `-- uses: a, b` line makes other statements available as CTEs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

SQL_FOLDERS = (
    files("riskloom") / "plans" / "sql",
    files("riskloom") / "streaming" / "sql",
)


def _find_statement_paths(folders: Sequence[Traversable]) -> dict[str, Traversable]:
    return {
        path.name.removesuffix(".sql"): path
        for folder in folders
        for path in folder.iterdir()
    }


def _load_with_dependencies(name: str, paths: dict[str, Traversable]) -> dict[str, str]:
    """Load a statement and its transitive dependencies, with dependencies first."""
    sql = paths[name].read_text(encoding="utf-8")
    statements = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements |= _load_with_dependencies(dependency, paths)
    return statements | {name: sql}


def list_statement_names(folders: Sequence[Traversable] = SQL_FOLDERS) -> list[str]:
    return sorted(_find_statement_paths(folders))


def build_statement(name: str, folders: Sequence[Traversable] = SQL_FOLDERS) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    statements = _load_with_dependencies(name, _find_statement_paths(folders))
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
