"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is a single SELECT over the landed tables and may reference other files by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    paths = (path for path in files(__name__).iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name]):
        if table_name in _load_statements():
            dependencies += [*_resolve_dependencies(table_name), table_name]
    return list(dict.fromkeys(dependencies))


def build_statement(name: str) -> str:
    """Build a statement with its dependencies as CTEs, requiring only views named after the landed tables."""
    ctes = ",\n".join(
        f"{dependency} AS MATERIALIZED (\n{_load_statements()[dependency]})"
        for dependency in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"
        if ctes
        else _load_statements()[name]
    )
