"""Expressions for a player row's side, match result and account."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if

from matchlake.functions.columns import value_or_null

# Sentinel account id that the service reports for every player with a private profile.
ANONYMOUS_ACCOUNT = 4294967295

# The ten player slots of a standard match. Other values occur in malformed rows.
RADIANT_SLOTS = (0, 1, 2, 3, 4)
DIRE_SLOTS = (128, 129, 130, 131, 132)
STANDARD_SLOTS = RADIANT_SLOTS + DIRE_SLOTS

# Lower slots are radiant and higher slots are dire; the boundary slot belongs to neither side.
SIDE_BOUNDARY_SLOT = 10

# A leaver status at or above this value means the player abandoned the match.
ABANDONED_STATUS = 2


def is_radiant() -> Column:
    """Return true for radiant, false for dire, and null if the row has no side."""
    slot = col("player_slot")
    return value_or_null(slot != SIDE_BOUNDARY_SLOT, slot < SIDE_BOUNDARY_SLOT)


def in_standard_slot() -> Column:
    return col("player_slot").isin(*STANDARD_SLOTS)


def is_known_account() -> Column:
    """Return whether the account identifies a player: false if anonymous, null for bots."""
    return col("account_id") != ANONYMOUS_ACCOUNT


def has_picked_hero() -> Column:
    return col("hero_id") > 0


def has_abandoned() -> Column:
    return col("leaver_status") >= ABANDONED_STATUS


def player_win(*, missing_result_is_dire_win: bool = False) -> Column:
    """Derive the player's win flag from ``player_slot`` and ``radiant_win``; null without a side.

    Reports keep a missing result as null, while the serving tables count it as a dire win.
    """
    radiant_win = col("radiant_win")
    return is_radiant() == (
        radiant_win.eqNullSafe(True) if missing_result_is_dire_win else radiant_win
    )


def win_aggregates() -> dict[str, Column]:
    """Return aggregates over ``win``: ``decided`` counts non-null values and ``wins`` true ones."""
    return {"decided": count("win"), "wins": count_if("win")}
