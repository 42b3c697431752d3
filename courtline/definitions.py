"""Reference SQL queries that document job outputs and are used to validate the Spark plans.

The queries target DuckDB and small datasets, and read views named after the input tables. Each
file declares its dependencies on other definitions in a ``-- uses:`` line.
"""

import re
from importlib.resources import files
from textwrap import indent

SHARED_PACKAGE = "plans"
JOB_PACKAGES = ("jobs", "streaming")


def load_job_definitions() -> dict[str, str]:
    """Return a self-contained query for each job that has a SQL definition."""
    return {name: load_definition(name) for name in _read_sql_files(*JOB_PACKAGES)}


def load_definition(name: str) -> str:
    """Build the query for a job or shared table, with its dependencies included as CTEs."""
    queries = _read_sql_files(SHARED_PACKAGE, *JOB_PACKAGES)
    ctes = (
        f"{dep} AS MATERIALIZED (\n{indent(queries[dep], '  ')})"
        for dep in _resolve_dependencies(name, queries)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql_files(*packages: str) -> dict[str, str]:
    sql_dirs = (files("courtline") / package / "sql" for package in packages)
    paths = (path for sql_dir in sql_dirs for path in sql_dir.iterdir())
    return dict(
        sorted(
            (path.name.removesuffix(".sql"), path.read_text("utf-8")) for path in paths
        )
    )


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order, dependencies first."""
    uses_match = re.search(r"^-- uses: (.+)$", queries[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    node
                    for dep in direct_deps
                    for node in _resolve_dependencies(dep, queries)
                ),
                name,
            ]
        )
    )
