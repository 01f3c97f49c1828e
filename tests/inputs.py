"""Builders for small test input tables. All generated data is synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.schemas import INPUT_TABLES, ITEM_SLOTS, MATCH, PLAYER

# 2025-01-01 00:00:00 UTC.
NEW_YEAR_EPOCH = 1_735_689_600

HEROES = [
    {"id": 1, "name": "npc_hero_ash"},
    {"id": 2, "name": "npc_hero_npc_hero_birch"},
]
ITEMS = [
    {"id": 1, "name": "item_boots", "localized_name": "Boots"},
    {"id": 2, "name": "item_axe_item_", "localized_name": "Äxe "},
]

SCHEMA_BLOCK = {"type": "struct", "fields": [{"field": name} for name in PLAYER.names]}


def moment(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_source_row(**values) -> dict:
    """Build a source table row with realistic defaults, overridden by ``values``."""
    player = {
        "account_id": 7,
        "player_slot": 0,
        "hero_id": 1,
        **dict.fromkeys(ITEM_SLOTS, 0),
    }
    stats = {"leaver_status": 0, "gold_per_min": 400, "xp_per_min": 500}
    match = {
        "radiant_win": True,
        "duration": 1800,
        "start_time": NEW_YEAR_EPOCH,
        "match_id": 100,
    }
    return player | stats | match | {"cluster": 1, "lobby_type": 0} | values


def make_envelope(
    op: str | None, before: dict | None, after: dict | None, **source
) -> dict:
    """Build a CDC envelope in the connector's format, with booleans encoded as integers."""

    def encode_image(row: dict | None) -> dict | None:
        return row and {
            name: int(v) if isinstance(v, bool) else v for name, v in row.items()
        }

    payload = {
        "before": encode_image(before),
        "after": encode_image(after),
        "source": source,
        "op": op,
    }
    return {"schema": SCHEMA_BLOCK, "payload": payload | {"ts_ms": source.get("ts_ms")}}


def make_message(
    offset: int, value: dict | bytes | None, at: float = NEW_YEAR_EPOCH
) -> dict:
    value = json.dumps(value).encode() if isinstance(value, dict) else value
    return {"msg_offset": offset, "msg_time": moment(at), "msg_value": value}


def insert(offset: int, at: float = NEW_YEAR_EPOCH, **values) -> dict:
    """Build a CDC insert message for ``make_source_row(**values)``."""
    source_metadata = {
        "ts_ms": int(at * 1000),
        "file": "log.1",
        "pos": offset,
        "row": 0,
    }
    return make_message(
        offset,
        make_envelope("c", None, make_source_row(**values), **source_metadata),
        at,
    )


def make_match_body(*rows: dict) -> str:
    """Build a multiline JSON response body that parses into ``rows``."""
    players = [
        {name: v for name, v in row.items() if name not in MATCH.names} for row in rows
    ]
    match = {name: rows[0][name] for name in MATCH.names}
    return json.dumps({"result": {"players": players, **match}}, indent=1)


def make_fetch(
    fetch_id: int, body: str | None, match_id: int = 100, at: float = NEW_YEAR_EPOCH
) -> dict:
    names = INPUT_TABLES["match_documents"].names
    return dict(zip(names, (fetch_id, match_id, moment(at), body)))


def add_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))
    pq.write_table(arrow_table, path / ".arriving")
    (path / ".arriving").rename(path / f"{len(list(path.iterdir()))}.parquet")


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder``. Catalogs default to sample rows, the rest to empty."""
    rows = {"hero_catalog": HEROES, "item_catalog": ITEMS} | rows
    for table in INPUT_TABLES:
        add_file(folder, table, rows.get(table, []))
    return str(folder)


def create_database() -> str:
    """Return the JDBC URL of an empty in-memory database embedded in the test JVM (no port)."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
