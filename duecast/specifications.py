"""Reference SQL that specifies each query's expected result, for single-node execution in DuckDB.

The statements are stored next to the code they describe, as ``PACKAGE/sql/NAME.sql``, and are written independently
of it; the tests compare the two. A statement reads the input tables by name and declares the statements it
depends on in a ``-- uses:`` line. ``{{NAME}}`` inlines another statement's text, whose table names then resolve
in the scope where it is included.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)}}")


def build_specification_sql(name: str) -> str:
    """Return the named statement with its dependencies prepended as common table expressions."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{statements()[dep]})"
        for dep in resolve_dependencies(name)
    ]
    if not ctes:
        return statements()[name]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statements()[name]})"


def resolve_dependencies(name: str) -> list[str]:
    """Return the named statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*resolve_dependencies(direct_dep), direct_dep)
        )
    )


@cache
def statements() -> dict[str, str]:
    """Return the SQL of every statement, keyed by name, with includes expanded."""
    sql_dirs = [
        package / "sql" for package in files("duecast").iterdir() if package.is_dir()
    ]
    sql_files = [
        file
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    ]
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
    return {
        name: _INCLUDE_PATTERN.sub(
            lambda match: _USES_PATTERN.sub("", sql_by_name[match[1]]), sql
        )
        for name, sql in sql_by_name.items()
    }
