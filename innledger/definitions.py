"""Reference SQL definitions of the queries, used by the tests to validate the Spark implementations.

Each package stores them in its `sql` folder, one file per result, in the DuckDB dialect. They are written
for correctness rather than performance, and may reference input tables and other definitions by name.
"""

import re
from functools import cache
from pathlib import Path


def list_defined_queries() -> list[str]:
    """Return the sorted names of all reference SQL definitions."""
    return sorted(_files())


def build_query_sql(name: str) -> str:
    """Build a single SQL statement over the input tables, inlining the query's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, None]:
    """Return the names of a definition and its transitive dependencies in topological order."""
    resolved = {}
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _files()[name]):
        if table_name in _files():
            resolved |= _resolve_dependencies(table_name)
    return resolved | {name: None}
