"""DuckDB reference statements that define the expected query results independently of Spark.

Each statement is stored next to its query as ``<name>.sql``. An optional first line ``-- uses: a, b`` declares other
statements that it reads as tables.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by its own name."""
    first_line = _load_sql_files()[name].partition("\n")[0]
    deps = (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *[upstream for dep in deps for upstream in _resolve_dependencies(dep)],
                name,
            ]
        )
    )


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query, with dependencies as CTEs, over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
