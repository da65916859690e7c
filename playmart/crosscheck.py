"""DuckDB reference queries for the jobs, stored in the adjacent `sql` directories.

The queries use naive approaches (full windows, all-pairs joins and recursion) to validate the distributed
plans independently. Each query references input tables by name. A `-- uses: a, b` directive also lets it
reference the results of other queries by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    directives = re.findall(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    direct_deps = [dep for directive in directives for dep in directive.split(", ")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def has_sql(name: str) -> bool:
    """Return whether a job has a reference query. Estimates and trained models have none."""
    return name in _load_sql_statements()


def build_sql(name: str) -> str:
    """Build a self-contained statement for the named query, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
