"""Reference SQL definitions of the queries.

Each package's ``sql/<name>.sql`` defines a query result in DuckDB SQL, written for clarity rather
than performance. Tests compare the Spark results against these statements. A statement can
reference others as CTEs by declaring them in a ``-- Builds on: a, b`` comment line.
To evaluate another statement against different input, inline it with a ``${name}`` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_DEPENDENCY_PATTERN = re.compile(r"^-- Builds on: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = (
        package / "sql" for package in files("matricula").iterdir() if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def has_definition(name: str) -> bool:
    """Return whether a reference SQL definition exists for ``name``."""
    return name in _load_sql_statements()


def definition(name: str) -> str:
    """Build a self-contained SQL query for ``name`` that reads views named after the extracts."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in _resolve_dependency_order(name)
    )
    ctes = _PLACEHOLDER_PATTERN.sub(lambda match: definition(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str) -> list[str]:
    deps = [
        dep
        for line in _DEPENDENCY_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in deps
                    for cte_name in _resolve_dependency_order(dep)
                ),
                name,
            ]
        )
    )
