"""Small synthetic input tables that are far dirtier than real data.

Values come from narrow ranges, so keys collide and timestamps tie or fall on boundaries. One
skewed match holds about a third of the rows, any field may be null, and some JSON payloads are
deliberately malformed.
"""

import json
from random import Random

from matchlake.functions.players import ANONYMOUS_ACCOUNT, STANDARD_SLOTS
from matchlake.functions.time import DAY
from matchlake.schemas import ITEM_SLOTS, SOURCE_ROW
from tests.inputs import NEW_YEAR_EPOCH, make_envelope, make_fetch, make_message, moment

SKEWED_MATCH_ID = 20
HUGE_ID = 2**62
COMBAT_FIELDS = ("kills", "deaths", "assists", "hero_damage")


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    exported_rows = _random_exported_rows(rng)
    tables = {
        "match_data": exported_rows,
        "change_messages": _random_change_messages(rng, exported_rows),
        "match_documents": [
            _random_fetch(rng, fetch_id) for fetch_id in range(-5, 120)
        ],
        "match_listings": [_random_poll(rng, poll_id) for poll_id in range(80)],
        "hero_catalog": _heroes(range(1, 13)),
        "item_catalog": _make_items(range(1, 11)),
        "catalog_documents": _make_catalog_pulls(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _heroes(ids: range) -> list[dict]:
    edge_cases = {
        2: "npc_hero_h1",
        3: "npc_hero_npc_hero_h3",
        4: "NPC_HERO_h4",
        5: "npc_npc_hero_hero_",
    }
    return [{"id": id_, "name": edge_cases.get(id_, f"npc_hero_h{id_}")} for id_ in ids]


def _make_items(ids: range) -> list[dict]:
    edge_cases = {
        2: "Item 1",
        3: None,
        4: "item 1",
        5: "Item 1 ",
        6: "～",
        7: "\U0001f5e1",
        8: "",
    }
    return [
        {
            "id": id_,
            "name": f"item_i{id_ % 9}",
            "localized_name": edge_cases.get(id_, f"Item {id_}"),
        }
        for id_ in ids
    ]


def _make_catalog_pulls() -> list[dict]:
    dirty_entries = [
        {"name": "no id"},
        None,
        {"id": 9, "name": "a"},
        {"id": 9},
        {"id": 3, "name": "x"},
    ]
    pulls = [
        ("heroes", 0, {"heroes": _heroes(range(1, 4))}),
        ("heroes", 5, {"heroes": _heroes(range(1, 5))}),
        ("heroes", 5, {"heroes": _heroes(range(2, 14)) + dirty_entries}),
        ("heroes", 9, {"heroes": []}),
        ("Heroes", 9, {"heroes": _heroes(range(1, 3))}),
        ("items", 6, {"items": _make_items(range(2, 12)) + dirty_entries}),
        ("items", 1, {"items": _make_items(range(1, 3))}),
        ("items", 9, {"heroes": _heroes(range(1, 3))}),
    ]
    return [
        {
            "pull_id": i,
            "kind": kind,
            "pulled_at": moment(ts),
            "body": json.dumps({"result": body}),
        }
        for i, (kind, ts, body) in enumerate(pulls)
    ]


def _inject_nulls(rng: Random, record: dict, null_rate: float = 0.05) -> dict:
    return {
        name: None if rng.random() < null_rate else value
        for name, value in record.items()
    }


def _random_match_id(rng: Random) -> int:
    return (
        SKEWED_MATCH_ID
        if rng.random() < 1 / 3
        else rng.choice([*range(-2, 45), HUGE_ID])
    )


def _random_timestamp(rng: Random) -> float:
    """Return epoch seconds on or near a ten-minute boundary, around the start of one of 5 days."""
    boundary = NEW_YEAR_EPOCH + rng.randrange(-1, 4) * DAY + rng.randrange(-1, 9) * 600
    return boundary + rng.choice([0, 0, 0, 0.000001, -0.000001, 1])


def _random_match(rng: Random, match_id: int) -> dict:
    start_time = int(_random_timestamp(rng)) + rng.choice([0, 7200, -7200])
    return {
        "radiant_win": rng.random() < 0.5,
        "duration": rng.choice(
            [-60, 0, 599, 600, 1200, 1800, 3599, 3600, 4200, 2 * DAY]
        ),
        "start_time": rng.choice([start_time] * 20 + [0, 2**32 - 1]),
        "match_id": match_id,
        "cluster": rng.randrange(3),
        "lobby_type": rng.choice([0, 4, 7]),
    }


def _random_player(rng: Random) -> dict:
    return {
        "account_id": rng.choice(
            [*range(-1, 25), HUGE_ID] + [ANONYMOUS_ACCOUNT, 3] * 6
        ),
        "player_slot": rng.choice(STANDARD_SLOTS * 3 + (-1, 5, 10, 133)),
        "hero_id": rng.choice([*range(-1, 15), HUGE_ID]),
        **{slot: rng.choice([*range(-1, 13), 0, 0, HUGE_ID]) for slot in ITEM_SLOTS},
        "leaver_status": rng.choice([0, 0, 0, 1, 2, 4]),
        "gold_per_min": rng.choice([*range(200, 800, 50)] * 4 + [-5, 0, 2**31 - 1]),
        "xp_per_min": rng.randrange(300, 304),
    }


def _random_source_row(rng: Random) -> dict:
    return _inject_nulls(
        rng, _random_player(rng) | _random_match(rng, _random_match_id(rng))
    )


def _random_full_match(rng: Random, match_id: int) -> list[dict]:
    match = _random_match(rng, match_id)
    hero_ids = rng.sample(range(1, 15), 10)
    return [
        _random_player(rng) | match | {"player_slot": slot, "hero_id": hero_id}
        for slot, hero_id in zip(STANDARD_SLOTS, hero_ids)
    ]


def _random_exported_rows(rng: Random) -> list[dict]:
    full_match_rows = [
        row for match_id in range(35, 80) for row in _random_full_match(rng, match_id)
    ]
    oversized_match = _random_match(rng, SKEWED_MATCH_ID + 100)
    rows = full_match_rows + [_random_source_row(rng) for _ in range(200)]
    rows += [_random_player(rng) | oversized_match for _ in range(350)]
    return rows + rng.choices(rows, k=40) + [dict.fromkeys(SOURCE_ROW.names)] * 2


def _serialize_with_corruption(rng: Random, payload: dict) -> str | None:
    """Serialize ``payload`` to JSON, occasionally returning a malformed or unexpected body."""
    text = json.dumps(payload, indent=rng.choice([None] * 9 + [2]))
    malformed = [
        None,
        "",
        " ",
        text[:-1],
        text[: len(text) // 2],
        text + "}",
        text + text,
    ]
    unexpected = [
        f"[{text}]",
        "<html>busy</html>",
        "null",
        "{}",
        '{"result": {"error": "gone"}}',
    ]
    return rng.choice(malformed + unexpected) if rng.random() < 0.12 else text


def _random_change_messages(rng: Random, exported_rows: list[dict]) -> list[dict]:
    row_images, changes = list(exported_rows), []
    pending_inserts = [
        row for match_id in range(90, 96) for row in _random_full_match(rng, match_id)
    ]
    for _ in range(600):
        op = rng.choice(["c"] * 6 + ["u"] * 3 + ["d", "d", "r", "t", "C", None])
        before = rng.choice(row_images[-150:]) if op in ("u", "d") else None
        after = (
            pending_inserts.pop()
            if pending_inserts and op == "c" and rng.random() < 0.3
            else _random_source_row(rng)
        )
        if op == "u":
            after = before | dict(rng.sample(sorted(after.items()), rng.randrange(4)))
        row_images.append(after)
        if rng.random() < 0.2:
            after = after | {
                "patch": rng.choice([None, "7.1", [1]]),
                "Hero_ID": {"x": 1},
            }
        source = {
            "ts_ms": int(_random_timestamp(rng) * 1000),
            "file": rng.choice(["log.1", "log.2", "Log.1"]),
            "pos": rng.randrange(150),
            "row": rng.randrange(2),
            "snapshot": rng.choice(["true", "last", "false", "True"]),
        }
        after = None if op == "d" else after
        changes.append(make_envelope(op, before, after, **_inject_nulls(rng, source)))
        if rng.random() < 0.05:
            changes.extend(changes[-4:])
    payloads = [_serialize_with_corruption(rng, change) for change in changes]
    return [
        make_message(
            3 * i - 30,
            None if payload is None else payload.encode(),
            _random_timestamp(rng),
        )
        for i, payload in enumerate(payloads)
    ]


def _random_fetch(rng: Random, fetch_id: int) -> dict:
    def make_player() -> dict | None:
        upgrades = [
            _inject_nulls(
                rng, {"ability": rng.choice([9, 10]), "level": rng.randrange(4)}
            )
            for _ in range(rng.randrange(8))
        ]
        combat_stats = {name: rng.randrange(3) for name in COMBAT_FIELDS}
        nested_fields = {
            "ability_upgrades": upgrades,
            "custom_game": {"winner": rng.random() < 0.5},
        }
        if rng.random() < 0.02:
            return None
        return _inject_nulls(rng, _random_player(rng) | combat_stats | nested_fields)

    match = _random_match(rng, _random_match_id(rng))
    players = [make_player() for _ in range(rng.choice([0, 1, 3, 10, 10, 12]))]
    body = _serialize_with_corruption(
        rng, {"result": _inject_nulls(rng, match | {"players": players})}
    )
    return make_fetch(
        fetch_id,
        body,
        rng.choice([match["match_id"]] * 9 + [85]),
        _random_timestamp(rng),
    )


def _random_poll(rng: Random, poll_id: int) -> dict:
    def make_listing() -> dict:
        match = _random_match(
            rng, rng.choice([_random_match_id(rng)] * 5 + [rng.randrange(80, 99)])
        )
        players = [
            _inject_nulls(rng, _random_player(rng)) for _ in range(rng.randrange(3))
        ]
        listing_fields = {"match_seq_num": rng.randrange(9), "players": players}
        return _inject_nulls(rng, match | listing_fields)

    page = {"result": {"matches": [make_listing() for _ in range(rng.randrange(5))]}}
    return {
        "poll_id": poll_id,
        "polled_at": moment(_random_timestamp(rng)),
        "body": _serialize_with_corruption(rng, page),
    }
