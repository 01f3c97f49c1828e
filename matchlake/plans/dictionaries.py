"""Build, refresh and validate the hero and item dictionaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    isnull,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)

from matchlake.functions.columns import is_distinct_from, alias_columns, value_or_null
from matchlake.operators.keyed import count_duplicates
from matchlake.operators.reshape import conform_to_schema
from matchlake.operators.sizing import broadcast_if_small
from matchlake.schemas import INPUT_TABLES, ITEM_SLOTS
from matchlake.sinks.table import store
from matchlake.sources.dictionaries import HEROES, ITEMS, Dictionary
from matchlake.sources.tables import read_table, table_path
from matchlake.workspace import resolve_output_folder


def publish_lookup(entries: DataFrame, path: str) -> DataFrame:
    """Write a lookup table. A null or duplicate id fails the write and preserves the old table."""
    return store(_enforce_unique_ids(entries), path)


def deploy_dictionaries(heroes: DataFrame, items: DataFrame, folder: str) -> None:
    """Write the hero and item catalogs to a new ``folder`` for jobs to use in name lookups."""
    for dictionary, entries in ((HEROES, heroes), (ITEMS, items)):
        catalog = conform_to_schema(
            _enforce_unique_ids(entries), INPUT_TABLES[dictionary.table]
        )
        catalog.write.parquet(table_path(folder, dictionary.table))


def deploy_pulls(
    pulls: DataFrame, folder: str, previous_dir: str | None = None
) -> None:
    """Deploy the latest usable ``pulls`` to ``folder``, merged with ``previous_dir``'s entries.

    Raises ``ValueError`` if a dictionary has no usable pull and no previous version to fall back
    on, because an empty catalog would silently leave the names null in every served row.
    """
    entries = []
    for dictionary in (HEROES, ITEMS):
        if previous_dir:
            deployed = dictionary.deployed(pulls.sparkSession, previous_dir)
            entries.append(merge_pull(dictionary, deployed, pulls))
        elif dictionary.usable_pulls(pulls).isEmpty():
            raise ValueError(f"there is no usable pull of {dictionary.kind}")
        else:
            entries.append(dictionary.newest_pull(pulls))
    deploy_dictionaries(*entries, folder)


def refresh_dictionary(
    dictionary: Dictionary, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the dictionary deployed in ``data_dir``, merged with the latest usable pull there."""
    pulls = read_table(spark, data_dir, "catalog_documents")
    return merge_pull(dictionary, dictionary.deployed(spark, data_dir), pulls)


def merge_pull(
    dictionary: Dictionary, entries: DataFrame, pulls: DataFrame
) -> DataFrame:
    """Merge the deployed ``entries`` with the latest usable pull, adding a ``status`` column.

    Entries missing from the pull are kept as ``retired``, because old matches still reference them.
    If there is no usable pull, every entry is ``unchanged``.
    """
    names = struct(
        *[name for name in INPUT_TABLES[dictionary.table].names if name != "id"]
    )
    deployed = entries.select("id", names.alias("old"))
    incoming = dictionary.newest_pull(pulls).select("id", names.alias("new"))
    usable_pulls = dictionary.usable_pulls(pulls)
    status = (
        when(isnull("old"), "added")
        .when(
            (usable_pulls.agg(count("*")).scalar() == 0)
            | ~is_distinct_from("old", "new"),
            "unchanged",
        )
        .when(isnull("new"), "retired")
        .otherwise("renamed")
    )
    return (
        deployed.join(incoming, "id", "full")
        .select("id", *alias_columns(entry=coalesce("new", "old"), status=status))
        .select(lit(dictionary.kind).alias("kind"), "id", "entry.*", "status")
    )


def hero_dictionary_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the hero lookup table from the latest usable pull."""
    entries = HEROES.pulled(spark, data_dir).select(
        "id", HEROES.short_name(spark).alias("hero"), "pull_id"
    )
    return publish_lookup(entries, f"{resolve_output_folder(spark, out_dir)}/heroes")


def item_dictionary_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the item lookup (internal and display names) from the latest usable pull."""
    entries = ITEMS.pulled(spark, data_dir).select(
        "id", ITEMS.short_name(spark).alias("name"), "localized_name", "pull_id"
    )
    return publish_lookup(entries, f"{resolve_output_folder(spark, out_dir)}/items")


def dictionary_refresh_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest pulls into both deployed dictionaries and write the result."""
    merged = refresh_dictionary(ITEMS, spark, data_dir).unionByName(
        refresh_dictionary(HEROES, spark, data_dir), allowMissingColumns=True
    )
    return store(merged, f"{resolve_output_folder(spark, out_dir)}/dictionaries")


def unknown_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hero and item ids in the source table that lookups silently resolve to null."""
    heroes = HEROES.deployed(spark, data_dir).select(lit(True).alias("is_hero"), "id")
    items = ITEMS.deployed(spark, data_dir).select(lit(False).alias("is_hero"), "id")
    # Deduplicate after the anti join, when only the few unmatched rows remain.
    unmatched_rows = (
        read_table(spark, data_dir, "match_data")
        .select("*", posexplode(array("hero_id", *ITEM_SLOTS)).alias("place", "id"))
        .filter(col("id") != 0)
        .withColumn("is_hero", col("place") == 0)
        .join(
            broadcast_if_small(heroes.unionByName(items)),
            ["is_hero", "id"],
            "left_anti",
        )
    )
    return (
        count_duplicates(unmatched_rows)
        .groupBy(when(col("is_hero"), "hero").otherwise("item").alias("kind"), "id")
        .agg(
            *alias_columns(uses=count("*"), matches=count_distinct("match_id")),
            *alias_columns(
                first_start=F.min("start_time"), last_start=F.max("start_time")
            ),
        )
    )


def _enforce_unique_ids(entries: DataFrame) -> DataFrame:
    """Add a lazy check to ``entries`` that fails the write on a null or duplicate id."""
    is_unique = count("id").over(Window.partitionBy("id")) == 1
    error = raise_error(format_string("dictionary id %s is not unique", "id"))
    return entries.withColumn("id", value_or_null(is_unique, "id").otherwise(error))
