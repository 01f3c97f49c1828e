"""Tests for the keyed, lookup and reshape operators on small in-memory DataFrames."""

import json

import pytest
from pyspark.sql.functions import count, desc

from matchlake.operators.keyed import (
    count_duplicates,
    earliest_per_key,
    latest_per_key,
    top_per_group,
)
from matchlake.operators.lookup import (
    join_aggregates,
    null_safe_semi_join,
    null_safe_anti_join,
    lookup,
)
from matchlake.operators.path_spec import reshape
from matchlake.operators.reshape import (
    conform_to_schema,
    flatten_children,
    pivot_by_position,
    zip_explode,
)
from matchlake.schemas import INT, LONG, STRING, build_struct
from tests.inputs import make_df
from tests.support import assert_rows

VERSIONS = [(1, None, "z"), (1, 5, "a"), (1, 5, "b"), (None, 1, "c"), (None, 1, "c")]
PARENTS = [(1, [{"x": 1}, None, {"x": 3}]), (2, []), (3, None)]

PAGE = {
    "page": {
        "n": 1,
        "games": [{"id": 5, "seats": [{"who": "a"}, {"who": 2}]}, {"id": 6}],
    }
}


@pytest.fixture
def versions(spark):
    return make_df(spark, "key INT, time INT, value STRING", VERSIONS)


@pytest.fixture
def parents(spark):
    return make_df(spark, "id INT, children ARRAY<STRUCT<x: INT>>", PARENTS)


@pytest.fixture
def pages(spark):
    return make_df(
        spark, "id INT, body STRING", [(1, json.dumps(PAGE)), (2, "{"), (3, None)]
    )


def test_latest_and_earliest_per_key_keep_one_row_and_sort_nulls_first(versions):
    latest_df = latest_per_key(versions, ["key"], ["time"], rows=count("*"))
    assert_rows(latest_df, [(1, 5, "b", 3), (None, 1, "c", 2)])
    assert_rows(
        earliest_per_key(versions, ["key"], ["time"]), [(1, None, "z"), (None, 1, "c")]
    )


def test_count_duplicates_supports_reaggregation(versions):
    counts_df = count_duplicates(versions.drop("value"))
    assert_rows(counts_df, [(1, None, 1), (1, 5, 2), (None, 1, 2)])
    assert_rows(count_duplicates(counts_df.drop("time")), [(1, 3), (None, 2)])


def test_top_per_group_returns_ranked_rows(versions):
    top_df = top_per_group(versions, ["key"], [desc("value")], 2).drop("time")
    assert_rows(top_df, [(1, "z", 1), (1, "b", 2), (None, "c", 1), (None, "c", 2)])


def test_lookup_preserves_row_count(spark):
    df = make_df(spark, "a BIGINT, b BIGINT", [(1, 2), (1, 2), (0, None), (9, 1)])
    lookup_df = make_df(spark, "id BIGINT, label STRING", [(1, "one"), (2, None)])
    labelled_df = lookup(df, lookup_df, {"a": "a", "b": "b_name"})
    assert labelled_df.columns == ["a", "b", "b_name"]
    assert_rows(
        labelled_df, [("one", 2, None)] * 2 + [(None, None, None), (None, 1, "one")]
    )


def test_semi_anti_and_aggregate_joins_match_null_keys(spark, versions):
    facts_df = make_df(spark, "key INT, fact STRING", [(None, "none"), (7, "seven")])
    assert_rows(null_safe_semi_join(versions, facts_df.select("key")), VERSIONS[3:])
    assert_rows(null_safe_anti_join(versions, facts_df.select("key")), VERSIONS[:3])
    assert_rows(
        join_aggregates(versions, facts_df, ["key"]), [(None, 1, "c", "none")] * 2
    )


def test_flatten_children_explodes_array_with_position(parents):
    expected = [(1, 0, 1), (1, 1, None), (1, 2, 3)]
    assert_rows(flatten_children(parents, "children", "place"), expected)
    outer_df = flatten_children(parents, "children", "place", keep_childless=True)
    assert_rows(outer_df, [*expected, (2, None, None), (3, None, None)])


def test_pivot_by_position_creates_columns_per_array_position(parents):
    wide_df = pivot_by_position(parents, "children", 4)
    assert wide_df.columns == ["id", "p1_x", "p2_x", "p3_x", "p4_x"]
    assert_rows(wide_df, [(1, 1, None, 3, None), (2, *[None] * 4), (3, *[None] * 4)])


def test_zip_explode_pairs_array_elements_by_position(spark):
    df = make_df(
        spark, "id INT, a ARRAY<INT>, b ARRAY<STRING>", [(1, [1, 2], ["x"]), (2, [1])]
    )
    assert_rows(
        zip_explode(df, ["id"], left="a", right="b"), [(1, 1, "x"), (1, 2, None)]
    )


def test_conform_to_schema_selects_by_name_without_casting(versions):
    assert conform_to_schema(versions, build_struct(value=STRING, key=INT)).columns == [
        "value",
        "key",
    ]
    with pytest.raises(
        ValueError, match="key should be bigint but is int; other .* is missing"
    ):
        conform_to_schema(versions, build_struct(key=LONG, other=INT))


def test_reshape_explodes_nested_arrays_and_repeats_parent_fields(pages):
    spec = {
        "page number": {"path": "page.n", "type": "int"},
        "game": {"path": "page.games[*].id", "type": "bigint"},
        "second_game": {"path": "page.games[1].id", "type": "bigint"},
        "seat": {"position": "page.games[*].seats[*]"},
        "who": {"path": "page.games[*].seats[*].who", "type": "string"},
    }
    result_df = reshape(pages, "body", spec, keep=["id"])
    assert result_df.columns == ["id", *spec]
    assert_rows(result_df, [(1, 1, 5, 6, 0, "a"), (1, 1, 5, 6, 1, None)])


def test_reshape_without_wildcards_returns_one_row_per_valid_document(pages):
    spec = {"beyond": {"path": "page.games[7].id", "type": "int"}}
    assert_rows(reshape(pages, "body", spec, keep=["id"]), [(1, None)])


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ([{"path": "a..b", "type": "int"}], "not a path"),
        (
            [{"path": "a", "type": "int"}, {"path": "a.b", "type": "int"}],
            "two different types",
        ),
        (
            [{"path": "a[*]", "type": "int"}, {"path": "b[*]", "type": "int"}],
            "one inside",
        ),
        ([{"path": "a"}], "needs a path and a type"),
        ([{"type": "int"}], "needs a path and a type"),
        ([{"position": "a"}], "needs a path and a type"),
    ],
)
def test_reshape_rejects_invalid_spec_before_execution(pages, rules, complaint):
    with pytest.raises(ValueError, match=complaint):
        reshape(
            pages, "body", {f"column_{index}": rule for index, rule in enumerate(rules)}
        )
