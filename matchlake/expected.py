"""Independently written DuckDB reference queries for testing job output.

Each job's query is stored next to it in ``<package>/sql/<job>.sql``. A query may reference the
views in ``sources/sql`` by name; the required views are prepended as CTEs.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_VIEWS = _PACKAGE / "sources" / "sql"


def expected_sql() -> dict[str, str]:
    """Return a self-contained query over the input tables for every job that has one."""
    views = {path.stem: path.read_text() for path in sorted(_VIEWS.glob("*.sql"))}
    paths = [
        path for path in sorted(_PACKAGE.glob("*/sql/*.sql")) if path.parent != _VIEWS
    ]
    return {path.stem: _with_view_ctes(path.read_text(), views) for path in paths}


def _with_view_ctes(query: str, views: dict[str, str]) -> str:
    required_views = dict.fromkeys(_resolve_view_dependencies(query, views))
    if not required_views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{views[name]})" for name in required_views)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_view_dependencies(query: str, views: dict[str, str]) -> list[str]:
    """Return the views that ``query`` depends on transitively, dependencies first."""
    direct_deps = [name for name in views if re.search(rf"(FROM|JOIN) {name}\b", query)]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_view_dependencies(views[name], views), name)
    ]
