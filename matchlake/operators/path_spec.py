"""Flatten JSON documents using a mapping from column names to JSON paths.

A spec gives each output column a path and a Spark type::

    {"match_id":   {"path": "result.match_id",           "type": "bigint"},
     "hero_id":    {"path": "result.players[*].hero_id", "type": "bigint"},
     "first_hero": {"path": "result.players[0].hero_id", "type": "bigint"},
     "seat":       {"position": "result.players[*]"}}

``[*]`` explodes an array, ``[n]`` selects one element, and ``position`` returns an element's
zero-based index. The spec compiles to a read schema and a few ``select`` calls, so fields it does
not reference are never materialized.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from matchlake.functions.sql import quoted
from matchlake.operators.parsing import parse_json

Spec = Mapping[str, Mapping[str, str]]

# A path segment is a field name, an array index, or _WILDCARD.
_Path = tuple[str | int, ...]
_WILDCARD = -1
_SEGMENT_PATTERN = re.compile(r"\.([^.\[\]]+)|\[(\d+|\*)\]")


def reshape(
    documents: DataFrame, column: str, spec: Spec, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract the ``spec`` columns from the JSON ``column``, passing through those in ``keep``.

    Arrays marked ``[*]`` must be nested; exploding unrelated arrays would give a cross product.
    Malformed documents are dropped. Supports streaming DataFrames.
    """
    paths = {name: _parse_rule_path(name, rule) for name, rule in spec.items()}
    type_names = {rule["type"] for rule in spec.values() if "type" in rule}
    types = {name: DataType.fromDDL(name) for name in type_names}
    schema = _build_schema(
        [(paths[name], types.get(spec[name].get("type"))) for name in spec]
    )
    df = parse_json(documents, column, schema, "_level_0").filter(
        "_level_0 IS NOT NULL"
    )

    levels = _get_explode_paths(list(paths.values()))
    for depth, level in enumerate(levels[1:], start=1):
        array_expr = _build_path_expr(level[:-1], levels)
        df = df.selectExpr(
            "*", f"posexplode({array_expr}) AS (_position_{depth}, _level_{depth})"
        )

    def build_expr(name: str) -> str:
        if "position" in spec[name]:
            return f"_position_{levels.index(paths[name])}"
        return _build_path_expr(paths[name], levels)

    return df.selectExpr(
        *keep, *[f"{build_expr(name)} AS {quoted(name)}" for name in spec]
    )


def _parse_rule_path(name: str, rule: Mapping[str, str]) -> _Path:
    if rule.keys() == {"path", "type"}:
        return _parse_path(rule["path"])
    if rule.keys() == {"position"} and rule["position"].endswith("[*]"):
        return _parse_path(rule["position"])
    raise ValueError(f"{name} needs a path and a type, or a position that ends in [*]")


def _parse_path(path: str) -> _Path:
    if not re.fullmatch(f"({_SEGMENT_PATTERN.pattern})+", f".{path}"):
        raise ValueError(f"{path!r} is not a path")
    segments = _SEGMENT_PATTERN.findall(f".{path}")
    return tuple(
        field or (_WILDCARD if index == "*" else int(index))
        for field, index in segments
    )


def _build_schema(leaves: Sequence[tuple[_Path, DataType | None]]) -> DataType:
    """Build the minimal schema covering every leaf. An untyped leaf only needs to exist."""
    leaf_types = {
        leaf_type for path, leaf_type in leaves if not path and leaf_type is not None
    }
    branches: dict[str | None, list] = {}
    for path, leaf_type in leaves:
        if path:
            field = path[0] if isinstance(path[0], str) else None
            branches.setdefault(field, []).append((path[1:], leaf_type))
    if len(leaf_types) + bool(branches) > 1 or (None in branches and len(branches) > 1):
        raise ValueError("the spec gives one place in the document two different types")
    if leaf_types:
        return leaf_types.pop()
    if None in branches:
        return ArrayType(_build_schema(branches[None]))
    return StructType(
        [
            StructField(name, _build_schema(subtree))
            for name, subtree in branches.items()
        ]
    )


def _get_explode_paths(paths: Sequence[_Path]) -> list[_Path]:
    """Return the root path, followed by the path of each array to explode, outermost first."""
    wildcard_paths = {
        path[: i + 1]
        for path in paths
        for i, segment in enumerate(path)
        if segment == _WILDCARD
    }
    levels = [(), *sorted(wildcard_paths, key=len)]
    if any(levels[-1][: len(level)] != level for level in levels):
        raise ValueError("arrays marked [*] must lie one inside the other")
    return levels


def _build_path_expr(path: _Path, levels: Sequence[_Path]) -> str:
    """Build the SQL expression for ``path``, relative to its innermost exploded element."""
    depth = max(
        depth for depth, level in enumerate(levels) if path[: len(level)] == level
    )
    expr = f"_level_{depth}"
    for segment in path[len(levels[depth]) :]:
        expr = (
            f"get({expr}, {segment})"
            if isinstance(segment, int)
            else f"{expr}.{quoted(segment)}"
        )
    return expr
