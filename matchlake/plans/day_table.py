"""The day table: one compact row per match and account, partitioned by calendar day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull

from matchlake.functions.columns import all_not_null, alias_columns, sum_if
from matchlake.functions.items import sorted_distinct, item_slots_array
from matchlake.functions.players import is_known_account, player_win
from matchlake.functions.time import calendar_columns, utc_date
from matchlake.operators.keyed import latest_per_key, top_per_group
from matchlake.operators.reshape import conform_to_schema
from matchlake.schemas import DAY_ROW, MATCH, PLAYER, select_fields, build_struct
from matchlake.sinks.base import Batch
from matchlake.sinks.keyed_table import KeyedTable, MergeRule
from matchlake.sinks.parts import partition_by_week
from matchlake.sources.dictionaries import (
    HEROES,
    ITEMS,
    read_hero_names,
    read_item_names,
    resolve_hero_names,
    resolve_item_names,
)
from matchlake.sources.documents import WRITE_ORDER, parse_documents, player_rows
from matchlake.sources.tables import read_table
from matchlake.workspace import cached, materialize, resolve_output_folder

DATE_COLUMNS = ["year", "month", "day"]
WITHIN_DAY_KEY = ["match_id", "account_id"]
DAY_KEY = [*DATE_COLUMNS, *WITHIN_DAY_KEY]
PAGE_SIZE = 20

_STORED_ROW = build_struct(DAY_ROW, WRITE_ORDER)


def build_day_rows(
    documents: DataFrame, heroes: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one day table row per document and player, including the write-order columns.

    The ``items`` column holds the item names for all ten slots, including nulls and duplicates.
    Supports streaming DataFrames.
    """
    players = resolve_item_names(
        resolve_hero_names(player_rows(parse_documents(documents)), heroes), items
    )
    derived_cols = alias_columns(items=item_slots_array(), win=player_win())
    return conform_to_schema(
        players.select("*", *calendar_columns("start_time"), *derived_cols), _STORED_ROW
    )


class DayTable:
    """The persisted day table, sorted newest match first within each day, and its rejected rows.

    Upserts are last-write-wins per key, so a match's anonymous players collapse into one row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = KeyedTable(
            spark,
            f"{folder}/days",
            _STORED_ROW,
            MergeRule(DAY_KEY, latest_by=WRITE_ORDER.names),
            parts={name: name for name in DATE_COLUMNS},
            partition_by=DATE_COLUMNS,
            descending_by=WITHIN_DAY_KEY,
        )
        self.rejected = KeyedTable(
            spark,
            f"{folder}/rejected",
            _STORED_ROW,
            MergeRule(WRITE_ORDER.names),
            partition_by_week("fetched_at"),
        )

    def load(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Idempotently upsert the output of ``build_day_rows``, deduplicating each row's items."""
        has_key = all_not_null(*DAY_KEY)
        self.rows.upsert(
            df.filter(has_key).withColumn("items", sorted_distinct("items")), batch
        )
        self.rejected.upsert(df.filter(~has_key), batch, unique=True)

    def read(self) -> DataFrame:
        return conform_to_schema(self.rows.read(), DAY_ROW)


def build_day_rows_from_raw(documents: DataFrame, pulls: DataFrame) -> DataFrame:
    """Build day rows with names from the latest usable pulls, not the deployed dictionaries."""
    entries = materialize(
        HEROES.newest_pull(pulls).unionByName(
            ITEMS.newest_pull(pulls), allowMissingColumns=True
        )
    )
    heroes = HEROES.short_names(entries.filter(col("kind") == HEROES.kind))
    items = ITEMS.short_names(entries.filter(col("kind") == ITEMS.kind))
    return conform_to_schema(build_day_rows(documents, heroes, items), DAY_ROW)


def load_day_table(documents: DataFrame, dictionary_dir: str, folder: str) -> DayTable:
    """Load ``documents`` into the day table in ``folder``."""
    spark = documents.sparkSession
    table = DayTable(spark, folder)
    heroes = read_hero_names(spark, dictionary_dir)
    items = read_item_names(spark, dictionary_dir)
    with cached(build_day_rows(documents, heroes, items)) as df:
        table.load(df)
    return table


def batch_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform raw match and dictionary documents into player rows with names, date and result."""
    documents = read_table(spark, data_dir, "match_documents")
    return build_day_rows_from_raw(
        documents, read_table(spark, data_dir, "catalog_documents")
    )


def day_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the match documents into the day table and return its rows."""
    documents = read_table(spark, data_dir, "match_documents")
    return load_day_table(
        documents, data_dir, resolve_output_folder(spark, out_dir)
    ).read()


def day_table_newest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows per day in the day table's sort order, newest matches first."""
    value_cols = ["hero_id", "gold_per_min", "xp_per_min"]
    parsed = parse_documents(
        read_table(spark, data_dir, "match_documents"),
        select_fields(MATCH, "match_id", "start_time"),
        select_fields(PLAYER, "account_id", *value_cols),
    )
    players = player_rows(parsed).select(
        *calendar_columns("start_time"),
        "match_id",
        "account_id",
        *value_cols,
        *WRITE_ORDER.names,
    )
    latest_rows = latest_per_key(
        players.filter(all_not_null(*DAY_KEY)), DAY_KEY, WRITE_ORDER.names
    )
    page = top_per_group(
        latest_rows, DATE_COLUMNS, list(map(desc, WITHIN_DAY_KEY)), PAGE_SIZE
    )
    return page.select(*DATE_COLUMNS, "place", "match_id", "account_id", *value_cols)


def day_key_collapse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the player slots lost per day because the day table's key uses the account id."""
    lost_slots = col("seats") - 1
    return (
        read_table(spark, data_dir, "match_data")
        .filter(all_not_null("start_time", "match_id"))
        .select(
            utc_date("start_time").alias("start_date"),
            "match_id",
            "account_id",
            "player_slot",
        )
        .distinct()
        .groupBy("start_date", "match_id", "account_id")
        .agg(count("*").alias("seats"))
        .groupBy("start_date")
        .agg(
            F.sum("seats").alias("seats"),
            sum_if(isnull("account_id"), "seats").alias("no_account"),
            count("account_id").alias("kept_rows"),
            sum_if(~is_known_account(), lost_slots).alias("lost_anonymous"),
            sum_if(is_known_account(), lost_slots).alias("lost_other"),
        )
    )
