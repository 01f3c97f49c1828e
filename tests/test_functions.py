"""Unit tests for column expressions, using literal input rows."""

from datetime import date, datetime

from matchlake.functions.columns import floor_to
from matchlake.functions.items import (
    sorted_distinct,
    item_build,
    has_build,
    format_id_list,
    item_slots_array,
)
from matchlake.functions.labels import map_lookup, strip_token
from matchlake.functions.players import player_win
from matchlake.functions.sql import string_literal
from matchlake.functions.time import (
    calendar_columns,
    epoch_micros,
    utc_hour,
    utc_timestamp,
    utc_timestamp_of_millis,
    utc_week,
)
from matchlake.schemas import ITEM_SLOTS, MAIN_SLOTS, PLAYER, SERVING_ROW, select_fields
from tests.inputs import make_df, moment
from tests.support import assert_rows


def test_player_win_rules_differ_only_for_null_result(spark):
    # player_slot, radiant_win, expected win (reporting rule), expected win (serving rule)
    cases = [
        (0, True, True, True),
        (9, False, False, False),
        (11, True, False, False),
        (132, False, True, True),
        (4, None, None, False),
        (128, None, None, True),
        (10, True, None, None),
        (10, None, None, None),
        (None, False, None, None),
    ]
    players_df = make_df(spark, "player_slot INT, radiant_win BOOLEAN", cases)
    assert_rows(
        players_df.select(
            "*", player_win(), player_win(missing_result_is_dire_win=True)
        ),
        cases,
    )


def test_timestamps_stay_utc_during_session_time_zone_dst_gap(spark):
    epoch_seconds = [0, 1_710_037_800, 1_735_689_599, 2**32 - 1]
    df = make_df(spark, "at BIGINT", [(ts,) for ts in [*epoch_seconds, None]])
    expected = [
        (
            f"{time:%Y-%m-%d %H:%M:%S}",
            time.replace(minute=0, second=0),
            date.fromordinal(time.toordinal() - time.weekday()),
            *time.timetuple()[:3],
        )
        for time in map(moment, epoch_seconds)
    ]
    formatted_col = utc_timestamp("at").cast("string")
    result_df = df.select(
        formatted_col, utc_hour("at"), utc_week("at"), *calendar_columns("at")
    )
    assert_rows(result_df, [*expected, (None,) * 6])


def test_timestamp_conversions_preserve_subsecond_precision(spark):
    millis_df = make_df(spark, "at BIGINT", [(1_735_689_600_123,), (-1,), (2**62,)])
    timestamps_df = millis_df.select(utc_timestamp_of_millis("at").alias("time"))
    assert_rows(
        timestamps_df.select("time", epoch_micros("time")),
        [
            (datetime(2025, 1, 1, 0, 0, 0, 123_000), 1_735_689_600_123_000),
            (datetime(1969, 12, 31, 23, 59, 59, 999_000), -1000),
            (None, None),
        ],
    )


def test_strip_token_removes_all_occurrences_in_one_pass(spark):
    cases = [
        ("item_a_item_b", "a_b"),
        ("ITEM_a", "ITEM_a"),
        ("itemitem__", "item_"),
        (None, None),
    ]
    assert_rows(
        make_df(spark, "name STRING", cases).select("*", strip_token("name", "item_")),
        cases,
    )


def test_map_lookup_returns_null_for_unknown_codes(spark):
    cases = [(1, "Smith's \\ ${hammer}"), (0, None), (None, None)]
    codes_df = make_df(spark, "code INT", cases)
    assert_rows(codes_df.select("code", map_lookup("code", dict(cases[:1]))), cases)
    assert_rows(codes_df.select(map_lookup("code", {})), [(None,)] * 3)


def test_item_array_keeps_nulls_and_duplicates_but_sorted_distinct_drops_them(spark):
    slots = ["z", None, "B", "z", *[None] * 5, "a"]
    df = make_df(spark, select_fields(SERVING_ROW, *ITEM_SLOTS), [tuple(slots), ()])
    items_df = df.select(item_slots_array().alias("items"))
    expected = [(slots, ["B", "a", "z"]), ([None] * 10, [])]
    assert_rows(items_df.select("items", sorted_distinct("items")), expected)


def test_item_build_returns_distinct_positive_ids_in_numeric_order(spark):
    df = make_df(
        spark,
        select_fields(PLAYER, *MAIN_SLOTS),
        [(10, 9, None, 10, 0, -3), (0, None, -1), ()],
    )
    builds_df = df.filter(has_build()).select(item_build().alias("ids"))
    assert_rows(builds_df.select(format_id_list("ids")), [("9,10",)])


def test_floor_to_rounds_down_and_string_literal_escapes_text(spark):
    text = "it's \\n ${spark.app.name} \n"
    floored_df = spark.range(-1, 400, 400).select(floor_to("id", 200))
    assert_rows(
        floored_df.selectExpr("*", string_literal(text)), [(-200, text), (200, text)]
    )
