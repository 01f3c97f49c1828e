"""Tests that compare job output on small synthetic inputs with hand-computed results."""

import json
from datetime import date

import pytest

from matchlake.jobs import JOBS
from matchlake.schemas import SOURCE_ROW
from tests.inputs import (
    NEW_YEAR_EPOCH,
    make_envelope,
    make_fetch,
    insert,
    make_match_body,
    make_message,
    moment,
    make_source_row,
    write_tables,
)
from tests.support import assert_rows

DAY = 86_400
ANONYMOUS_ACCOUNT_ID = 4_294_967_295
SLOTS = [0, 1, 2, 3, 4, 128, 129, 130, 131, 132]


def make_poll(poll_id: int, offset_seconds: int, *matches: dict) -> dict:
    body = json.dumps({"result": {"matches": matches}})
    return {
        "poll_id": poll_id,
        "polled_at": moment(NEW_YEAR_EPOCH + offset_seconds),
        "body": body,
    }


def make_catalog_pull(pull_id: int, kind: str, *entries: tuple) -> dict:
    entries = [dict(zip(("id", "name", "localized_name"), entry)) for entry in entries]
    body = json.dumps({"result": {kind: entries}})
    return {
        "pull_id": pull_id,
        "kind": kind,
        "pulled_at": moment(NEW_YEAR_EPOCH + pull_id),
        "body": body,
    }


def make_change_message(
    offset: int,
    op: str,
    before: dict | None,
    after: dict | None,
    pos: int,
    **source_fields,
):
    return make_message(
        offset,
        make_envelope(op, before, after, file="log.1", pos=pos, row=0, **source_fields),
    )


def make_full_match(match_id: int, gold_lead: int, radiant_win: bool) -> list[dict]:
    match = {"match_id": match_id, "radiant_win": radiant_win}
    return [
        make_source_row(player_slot=s, gold_per_min=400 + gold_lead * (s == 0), **match)
        for s in SLOTS
    ]


# Radiant wins match 100 and loses match 101 a week later. The input includes one duplicate row.
SECOND_MATCH = {
    "match_id": 101,
    "radiant_win": False,
    "duration": 599,
    "start_time": NEW_YEAR_EPOCH + 7 * DAY,
}
LEAVER = {"account_id": ANONYMOUS_ACCOUNT_ID, "leaver_status": 2}
MATCH_DATA_INPUTS = {
    "match_data": [
        make_source_row(item_0=1, item_1=1, item_2=2),
        make_source_row(item_0=1, item_1=1, item_2=2),
        make_source_row(
            account_id=8, player_slot=1, hero_id=2, backpack_0=1, gold_per_min=300
        ),
        make_source_row(player_slot=128, hero_id=9, item_neutral=7, **LEAVER),
        make_source_row(item_0=2, item_1=1, item_2=7, gold_per_min=500, **SECOND_MATCH),
        make_source_row(
            account_id=8, player_slot=128, hero_id=2, gold_per_min=None, **SECOND_MATCH
        ),
    ]
}
ROSTER = [{"account_id": 7, "player_slot": 0, "hero_id": 1}, {"player_slot": 128}]
MATCH_LISTING_INPUTS = {
    "match_listings": [
        make_poll(
            1,
            0,
            {"match_id": 100, "lobby_type": 1, "players": ROSTER},
            {"match_id": 102},
        ),
        make_poll(
            2,
            5,
            {"match_id": 100},
            {"match_id": 102},
            {"match_id": 102, "players": ROSTER},
            {},
        ),
        make_poll(3, DAY),
    ],
    "match_documents": [
        make_fetch(1, make_match_body(make_source_row())),
        make_fetch(2, make_match_body(make_source_row()), at=NEW_YEAR_EPOCH + DAY),
        make_fetch(3, None, match_id=102),
    ],
}
CATALOG_INPUTS = {
    "catalog_documents": [
        make_catalog_pull(1, "heroes", (5, "npc_hero_old")),
        make_catalog_pull(
            2,
            "heroes",
            (1, "first"),
            (1, "npc_hero_a_npc_hero_b"),
            (None, "x"),
            (2, None),
        ),
        make_catalog_pull(3, "heroes"),
        make_catalog_pull(4, "items", (1, "item_Item_a", " A"), (2, "item_b", " A")),
    ]
}
CHANGE_MESSAGE_INPUTS = {
    "change_messages": [
        insert(1),
        insert(2, gold_per_min=450),
        insert(7, hero_id=9, match_id=101),
        make_change_message(8, "d", make_source_row(), None, pos=8),
        make_message(9, None),
    ],
    "match_data": [
        make_source_row(gold_per_min=1),
        make_source_row(hero_id=2, gold_per_min=2),
    ],
}
COMBAT_STATS = {"kills": 3, "deaths": 0, "assists": 1, "custom_game": {"winner": True}}
NULL_OUTCOME_MATCH = {
    "match_id": 101,
    "radiant_win": None,
    "start_time": NEW_YEAR_EPOCH - 1,
}
MATCH_DOCUMENT_INPUTS = {
    "match_documents": [
        make_fetch(1, make_match_body(make_source_row(gold_per_min=1, **COMBAT_STATS))),
        make_fetch(
            2,
            make_match_body(
                make_source_row(hero_damage=900, **COMBAT_STATS),
                make_source_row(account_id=8),
            ),
        ),
        make_fetch(
            3,
            make_match_body(
                make_source_row(player_slot=128, **NULL_OUTCOME_MATCH, **COMBAT_STATS)
            ),
            match_id=101,
        ),
    ],
    "match_data": [make_source_row()],
}
# One player's game results, in order. The fourth game has two rows with conflicting results.
RESULTS = [[True], [True], [False], [True, False], [False], [False], [True], [False]]
CORRECTIONS = {"hero_id": (2, 0, 0, 1), "cluster": (2, 1, 1, 1)}

# Job name -> (input tables, expected rows, optional columns to compare; all by default).
EXAMPLES = {
    "hero_scoreboard": (
        MATCH_DATA_INPUTS,
        [
            (1, "ash", 2, 2, 1, 0.5, 0.4, 450.0, 500.0),
            (2, "birch", 2, 2, 2, 1.0, 0.4, 300.0, 500.0),
            (9, None, 1, 1, 0, 0.0, 0.2, 400.0, 500.0),
        ],
    ),
    "hero_win_by_duration": (
        MATCH_DATA_INPUTS,
        [
            (1, 0, 1, 0, 0.0, 0.5),
            (1, 30, 1, 1, 1.0, 0.5),
            (2, 0, 1, 1, 1.0, 1.0),
            (2, 30, 1, 1, 1.0, 1.0),
            (9, 30, 1, 0, 0.0, 0.0),
        ],
    ),
    "hero_daily_trend": (
        MATCH_DATA_INPUTS,
        [
            (1, date(2025, 1, 1), 1, 1, 1, 0, 1.0),
            (2, date(2025, 1, 1), 1, 1, 1, 0, 1.0),
            (9, date(2025, 1, 1), 1, 1, 1, 0, 0.0),
            (1, date(2025, 1, 8), 1, 1, 1, 1, 0.0),
            (2, date(2025, 1, 8), 1, 1, 1, 1, 1.0),
        ],
    ),
    "hero_synergy": (MATCH_DATA_INPUTS, [(1, 2, 1, 1, 1.0, 0.75)]),
    "item_scoreboard": (
        MATCH_DATA_INPUTS,
        [
            (1, "Boots", 3, 1, 0, 3, 3, 2, 2 / 3),
            (2, "Äxe ", 2, 0, 0, 2, 2, 1, 0.5),
            (7, None, 1, 0, 1, 2, 2, 0, 0.0),
        ],
    ),
    "hero_top_items": (
        MATCH_DATA_INPUTS,
        [(1, 1, "Boots", 2, 1.0), (1, 2, "Äxe ", 2, 1.0)],
    ),
    "frequent_item_sets": (
        MATCH_DATA_INPUTS,
        [
            ("1,2", 2, 2, 1.0, 0.5),
            ("1,7", 2, 1, 0.5, 0.0),
            ("2,7", 2, 1, 0.5, 0.0),
            ("1,2,7", 3, 1, 0.5, 0.0),
        ],
    ),
    "unknown_id_report": (
        MATCH_DATA_INPUTS,
        [
            ("hero", 9, 1, 1, NEW_YEAR_EPOCH, NEW_YEAR_EPOCH),
            ("item", 7, 2, 2, NEW_YEAR_EPOCH, NEW_YEAR_EPOCH + 7 * DAY),
        ],
    ),
    "side_win_rate_cube": (
        MATCH_DATA_INPUTS,
        [
            ("both", 1, 0, 2, 2, 1, 0.5, 1199.5),
            ("cluster", 1, None, 2, 2, 1, 0.5, 1199.5),
            ("lobby_type", None, 0, 2, 2, 1, 0.5, 1199.5),
            ("all", None, None, 2, 2, 1, 0.5, 1199.5),
        ],
    ),
    "leaver_impact": (
        MATCH_DATA_INPUTS,
        [(0, 0, 2, 1, 0.5), (0, 1, 1, 1, 1.0), (1, 0, 1, 0, 0.0)],
    ),
    "player_career_summary": (
        MATCH_DATA_INPUTS,
        [
            (
                7,
                False,
                2,
                2,
                1,
                0.5,
                0,
                1,
                1,
                NEW_YEAR_EPOCH,
                NEW_YEAR_EPOCH + 7 * DAY,
                450.0,
            ),
            (
                8,
                False,
                2,
                2,
                2,
                1.0,
                0,
                1,
                2,
                NEW_YEAR_EPOCH,
                NEW_YEAR_EPOCH + 7 * DAY,
                300.0,
            ),
            (
                ANONYMOUS_ACCOUNT_ID,
                True,
                1,
                1,
                0,
                0.0,
                1,
                1,
                9,
                NEW_YEAR_EPOCH,
                NEW_YEAR_EPOCH,
                400.0,
            ),
        ],
    ),
    "player_win_streaks": (
        {
            "match_data": [
                make_source_row(match_id=match_id, radiant_win=won)
                for match_id, results in enumerate(RESULTS)
                for won in results
            ]
        },
        [(7, 7, 2, 3, -1)],
    ),
    "peak_concurrent_matches": (
        {
            "match_data": [
                make_source_row(match_id=s, start_time=NEW_YEAR_EPOCH + s)
                for s in (-60, 10, 1740)
            ]
        },
        [
            (1, date(2024, 12, 31), 1, 1, moment(NEW_YEAR_EPOCH - 60)),
            (1, date(2025, 1, 1), 2, 2, moment(NEW_YEAR_EPOCH + 10)),
        ],
    ),
    "gold_lead_win_rate": (
        {
            "match_data": [
                *make_full_match(1, -1, True),
                *make_full_match(2, 0, True),
                *make_full_match(3, 199, False),
                *make_full_match(4, 500, True)[1:],
            ]
        },
        [(-200, 1, 1, 1.0), (0, 2, 1, 0.5)],
    ),
    "latest_listed_matches": (
        MATCH_LISTING_INPUTS,
        [(1, 102, *[None] * 3, 2), (2, 100, *[None] * 3, 2)],
    ),
    "listing_player_rows": (
        MATCH_LISTING_INPUTS,
        [(100, None, None, None, 2), (102, 0, 7, 0, 2), (102, 1, None, 128, 2)],
        ["match_id", "player_index", "account_id", "player_slot", "poll_id"],
    ),
    "unfetched_match_backlog": (
        MATCH_LISTING_INPUTS,
        [(102, moment(NEW_YEAR_EPOCH), moment(NEW_YEAR_EPOCH + 5), 2, 1)],
    ),
    "api_quota_usage": (
        MATCH_LISTING_INPUTS,
        [
            (date(2025, 1, 1), 2, 2, 1, 0, 0.00004),
            (date(2025, 1, 2), 1, 1, 1, 1, 0.00002),
        ],
    ),
    "hero_dictionary_load": (CATALOG_INPUTS, [(1, "a_b", 2), (2, None, 2)]),
    "item_dictionary_load": (
        CATALOG_INPUTS,
        [(1, "Item_a", " A", 4), (2, "b", " A", 4)],
    ),
    "stream_serving_restart": (CHANGE_MESSAGE_INPUTS, [(100, 2, 1), (101, 1, 0)]),
    "stream_start_latest": (
        CHANGE_MESSAGE_INPUTS,
        [
            ("earliest", "c", 3, 1, 7),
            ("earliest", "d", 1, 8, 8),
            ("earliest", "none", 1, 9, 9),
            ("latest", "c", 1, 7, 7),
            ("latest", "d", 1, 8, 8),
            ("latest", "none", 1, 9, 9),
        ],
    ),
    "stream_serving_with_history": (
        CHANGE_MESSAGE_INPUTS,
        [("ash", 450), ("birch", 2)],
        ["hero", "gold_per_min"],
    ),
    "outcome_flag_audit": (
        MATCH_DOCUMENT_INPUTS,
        [(True, True, True, 2, 2), (True, True, None, 1, 1), (True, None, True, 1, 1)],
    ),
    "document_source_reconciliation": (
        MATCH_DOCUMENT_INPUTS,
        [(100, 2, 1, 1, 0, "incomplete"), (101, 3, 0, 1, 0, "missing")],
    ),
    "day_table_newest_page": (
        MATCH_DOCUMENT_INPUTS,
        [
            (2025, 1, 1, 1, 100, 8, 1, 400, 500),
            (2025, 1, 1, 2, 100, 7, 1, 400, 500),
            (2024, 12, 31, 1, 101, 7, 1, 400, 500),
        ],
    ),
    "hero_combat_stats": (MATCH_DOCUMENT_INPUTS, [(1, 2, 6, 0, 2, 8.0, 30.0)]),
    "updated_column_counts": (
        {
            "change_messages": [
                make_change_message(
                    1,
                    "u",
                    make_source_row(),
                    make_source_row(hero_id=2, cluster=None),
                    pos=1,
                ),
                make_change_message(
                    2, "u", make_source_row(), make_source_row(duration=1), pos=1
                ),
                make_change_message(
                    3,
                    "u",
                    make_source_row(hero_id=2, cluster=None),
                    make_source_row(),
                    pos=3,
                ),
            ]
        },
        [(name, *CORRECTIONS.get(name, (0, 0, 0, 0))) for name in SOURCE_ROW.names],
    ),
    "capture_lag_by_hour": (
        {
            "change_messages": [
                *(insert(lag, at=NEW_YEAR_EPOCH + 1800 + lag) for lag in (-5, 10, 30)),
                make_change_message(
                    40,
                    "c",
                    None,
                    make_source_row(),
                    pos=40,
                    ts_ms=NEW_YEAR_EPOCH * 10**9,
                ),
            ]
        },
        [
            (moment(NEW_YEAR_EPOCH), 3, 10, 30, 30, 0),
            (
                None,
                1,
                *[NEW_YEAR_EPOCH * 999_999 - 1800] * 3,
                NEW_YEAR_EPOCH * (1000 - 10**9),
            ),
        ],
    ),
    "schema_drift_report": (
        {
            "change_messages": [
                make_message(
                    1, b'{"payload":{"after":{"rank":1,"cluster":2,"rank":null}}}'
                ),
                make_message(5, b'{"payload":{"after":{"rank":[1]}}}'),
            ]
        },
        [("rank", False, 2, 1, 1, 5), ("cluster", True, 1, 1, 1, 1)],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_hand_computed_result(spark, tmp_path_factory, outcome, job):
    base_dir = tmp_path_factory.getbasetemp()

    def run_job(job: str):
        inputs, _, *columns = EXAMPLES[job]
        result_df = JOBS[job](
            spark, write_tables(base_dir / f"example-{job}", **inputs)
        )
        return result_df.select(*columns or "*").toArrow()

    assert_rows(outcome(run_job), EXAMPLES[job][1])
