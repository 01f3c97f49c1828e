"""Repair stored item names after the item dictionary has changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from matchlake.functions.columns import all_not_null, is_distinct_from
from matchlake.operators.lookup import lookup
from matchlake.operators.reshape import zip_explode
from matchlake.plans.dictionaries import refresh_dictionary
from matchlake.schemas import ITEM_SLOTS, SOURCE_ROW, STRING, build_struct
from matchlake.sinks.table import Table, store
from matchlake.sources.dictionaries import (
    ITEMS,
    to_display_name_lookup,
    read_item_display_names,
)
from matchlake.sources.tables import read_table
from matchlake.workspace import materialize, resolve_output_folder

# Store ids alongside labels: ids may share a name, so a label cannot be repaired without its id.
LABELS = {slot: f"{slot}_label" for slot in ITEM_SLOTS}
LABELLED_ROW = build_struct(SOURCE_ROW, **dict.fromkeys(LABELS.values(), STRING))


def repair_labels(table: Table, item_names: DataFrame, report_path: str) -> DataFrame:
    """Update the labels in ``table`` from ``item_names`` and report the changed cells.

    The table is not rewritten if no labels change.
    """
    stored_rows = table.read()
    new_label_columns = {slot: f"{label}_fresh" for slot, label in LABELS.items()}
    old_labels = array(*LABELS.values())
    new_labels = array(*new_label_columns.values())
    # Filter to rows with a changed label before exploding to one row per item slot.
    cells = zip_explode(
        lookup(stored_rows, item_names, new_label_columns).filter(
            is_distinct_from(old_labels, new_labels)
        ),
        ["match_id", "player_slot"],
        column_name=lit(list(LABELS)),
        item_id=array(*LABELS),
        old_label=old_labels,
        new_label=new_labels,
    )
    stale_cells = cells.filter(is_distinct_from("old_label", "new_label"))
    report = store(stale_cells.distinct(), report_path)
    if not report.isEmpty():
        table.replace(lookup(stored_rows.drop(*LABELS.values()), item_names, LABELS))
    return report


def serving_relabel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relabel stored rows from the latest item dictionary and return the changed cells.

    The first run initializes the table with the deployed item names. Rows with a null match id or
    player slot are also repaired, but are excluded from the result.
    """
    folder = resolve_output_folder(spark, out_dir)
    table = Table(spark, f"{folder}/labelled", LABELLED_ROW)
    if not table.version:
        source_rows = read_table(spark, data_dir, "match_data")
        table.replace(
            lookup(source_rows, read_item_display_names(spark, data_dir), LABELS)
        )
    item_names = to_display_name_lookup(
        materialize(refresh_dictionary(ITEMS, spark, data_dir))
    )
    repaired_cells = repair_labels(table, item_names, f"{folder}/repaired_cells")
    return repaired_cells.filter(all_not_null("match_id", "player_slot"))
