"""Expressions that convert codes and internal names to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, replace, try_element_at

from matchlake.functions.columns import ColumnOrName


def strip_token(name: ColumnOrName, token: str) -> Column:
    """Remove every occurrence of ``token`` from ``name`` in a single case-sensitive pass."""
    return replace(name, lit(token))


def map_lookup(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Look up the label for ``code`` in a literal map, returning null if it is missing.

    Spark map lookups are linear scans, so use this only for a few codes. For dictionary tables,
    use ``matchlake.operators.lookup``.
    """
    label_map = create_map(*[lit(part) for entry in labels.items() for part in entry])
    return try_element_at(label_map.cast("map<bigint, string>"), code)
