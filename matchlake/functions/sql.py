"""Quoting helpers for generated SQL.

Long column lists are passed to Spark as SQL text, which takes one JVM call instead of several per
column.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Format ``names`` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
