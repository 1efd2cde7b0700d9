"""DuckDB SQL reference implementations of the exact (non-approximate) queries.

These statements favour clear correctness over performance and share no code with the Spark jobs.
The tests compare the two. A file may reference other files' results by name, declaring them on
``-- uses:`` lines. Source tables must be registered as views under their own names.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    direct_deps = [name for line in lines for name in line.split(", ")]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_read_sql(name)), name)
        )
    )


def with_dependencies(sql: str) -> str:
    """Return a self-contained query with the statement's dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_statement(name: str) -> str:
    """Build a self-contained query from the named SQL file and its dependencies."""
    return with_dependencies(_read_sql(name))
