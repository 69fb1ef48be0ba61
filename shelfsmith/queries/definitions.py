"""Reference SQL definitions of the queries (DuckDB dialect), loaded from the ``sql`` directory.

The statements favour readability over performance, and the tests validate the Spark queries against them.
A statement declares any dependencies on its first line, for example ``-- uses: scoped_skus``.
"""

from importlib.resources import files

_SQL_DIR = files("shelfsmith.queries") / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def read_definition(name: str) -> str:
    """Read a query's SQL definition, which may reference source tables and other queries."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    header = read_definition(name).partition("\n")[0] if name in names() else ""
    direct_deps = (
        header.removeprefix(_DEPENDENCY_PREFIX).split()
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            query for dep in direct_deps for query in [*resolve_dependencies(dep), dep]
        )
    )


def is_pure_sql(name: str) -> bool:
    """Return whether a query and all its dependencies are defined in SQL, with no model fit or greedy selection."""
    return {name, *resolve_dependencies(name)} <= set(names())


def build_statement(name: str) -> str:
    """Build a single statement over the source tables for a pure SQL query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{query} AS (\n{read_definition(query)})"
        for query in [*resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
