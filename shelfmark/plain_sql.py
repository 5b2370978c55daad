"""Reference implementations of each job in plain DuckDB SQL over the input tables.

The statements are stored in the ``sql`` directories next to the jobs, and the tests compare job output against
them. A statement declares its dependencies with a line such as ``-- uses: first, second AS other_name``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = [files("shelfmark") / package / "sql" for package in ("plans", "streaming")]


def names() -> set[str]:
    """Return the names of all statements, covering both jobs and their shared steps."""
    return {
        file.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for file in sql_dir.iterdir()
    }


def statement(name: str) -> str:
    """Return the self-contained SQL for a job."""
    return expand_ctes(_read(name))


def expand_ctes(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in re.findall(r"(?m)^\s*-- uses: (.+)$", sql):
        for reference in line.split(", "):
            name, _, alias = reference.partition(" AS ")
            query = _read(name)
            dependencies |= _resolve_dependencies(query) | {alias or name: query}
    return dependencies


def _read(name: str) -> str:
    for sql_dir in _SQL_DIRS:
        if (file := sql_dir / f"{name}.sql").is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL statement for {name}.")
