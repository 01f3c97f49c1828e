"""Expressions that combine a row's item columns into a single value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_join, greatest, lit, sort_array

from matchlake.functions.columns import ColumnOrName, as_column, bigint
from matchlake.schemas import ITEM_SLOTS, MAIN_SLOTS


def item_slots_array() -> Column:
    """Return the ten item slots as an array in slot order, including nulls and duplicates."""
    return F.array(*ITEM_SLOTS)


def sorted_distinct(array: ColumnOrName) -> Column:
    """Remove nulls and duplicates from an array and sort it in ascending order."""
    return sort_array(array_except(array, F.array(lit(None))))


def item_build() -> Column:
    """Return the item build: the distinct positive ids in the six main slots, sorted ascending."""
    empty_slot_id = bigint(0)
    item_ids = F.array(*[greatest(slot, empty_slot_id) for slot in MAIN_SLOTS])
    return sort_array(array_except(item_ids, F.array(empty_slot_id)))


def has_build() -> Column:
    """Return whether the row's build contains at least one item."""
    return greatest(*MAIN_SLOTS) > 0


def format_id_list(array: ColumnOrName) -> Column:
    """Format an array of ids as a comma-separated string."""
    return array_join(as_column(array).cast("array<string>"), ",")
