"""History listings: API responses to polls for the latest matches."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from matchlake.operators.parsing import parse_json
from matchlake.schemas import INT, LONG, PLAYER, select_fields, build_struct

LISTED_MATCH = build_struct(
    match_id=LONG,
    match_seq_num=LONG,
    start_time=LONG,
    lobby_type=INT,
    players=ArrayType(select_fields(PLAYER, "account_id", "player_slot", "hero_id")),
)


def parse_listings(listings: DataFrame, *fields: str) -> DataFrame:
    """Parse each poll into a ``matches`` array of structs with ``fields``, or null if malformed."""
    schema = build_struct(
        result=build_struct(matches=ArrayType(select_fields(LISTED_MATCH, *fields)))
    )
    parsed = parse_json(listings, "body", schema)
    return parsed.select("poll_id", "polled_at", "json.result.matches")
