"""Hero and item dictionaries, read from the deployed tables or pulled from the API."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, size
from pyspark.sql.types import ArrayType

from matchlake.functions.labels import strip_token
from matchlake.operators.keyed import latest_per_key
from matchlake.operators.lookup import lookup
from matchlake.operators.parsing import parse_json
from matchlake.operators.reshape import flatten_children
from matchlake.operators.sizing import broadcast_if_small
from matchlake.schemas import INPUT_TABLES, ITEM_SLOTS, build_struct
from matchlake.sources.documents import read_landing_folder
from matchlake.sources.tables import read_table


@dataclass(frozen=True)
class Dictionary:
    """A dictionary's pull ``kind``, deployed ``table`` and the ``token`` to strip from its names.

    The session config ``spark.matchlake.<kind>.token`` overrides the token.
    """

    kind: str
    table: str
    token: str

    def deployed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.table)

    def pulled(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.newest_pull(read_table(spark, data_dir, "catalog_documents"))

    def read_pulls(self, spark: SparkSession, path: str) -> DataFrame:
        """Read JSON response files into the ``catalog_documents`` schema."""
        return read_landing_folder(spark, path).selectExpr(
            "fetch_id AS pull_id",
            f"'{self.kind}' AS kind",
            "fetched_at AS pulled_at",
            "body",
        )

    def usable_pulls(self, pulls: DataFrame) -> DataFrame:
        """Return the parseable, non-empty pulls of this kind, with their ``entries``."""
        schema = build_struct(
            result=build_struct(**{self.kind: ArrayType(INPUT_TABLES[self.table])})
        )
        return (
            parse_json(pulls.filter(col("kind") == self.kind), "body", schema)
            .withColumn("entries", col("json.result")[self.kind])
            .select("kind", "pulled_at", "pull_id", "entries")
            .filter(size("entries") > 0)
        )

    def newest_pull(self, pulls: DataFrame) -> DataFrame:
        """Return the entries of the latest valid pull, with its ``kind`` and ``pull_id``.

        Entries without an id are dropped, and duplicate ids keep the last entry.
        """
        latest_pull = (
            self.usable_pulls(pulls)
            .orderBy(desc("pulled_at"), desc("pull_id"))
            .limit(1)
        )
        entries = flatten_children(latest_pull, "entries", "place").filter(
            isnotnull("id")
        )
        return latest_per_key(entries, ["id"], ["place"]).drop("place", "pulled_at")

    def short_name(self, spark: SparkSession) -> Column:
        """Return an entry's ``name`` with the token stripped."""
        return strip_token(
            "name", spark.conf.get(f"spark.matchlake.{self.kind}.token", self.token)
        )

    def short_names(self, entries: DataFrame) -> DataFrame:
        """Build a lookup table from id to name, with the token stripped."""
        name = self.short_name(entries.sparkSession)
        return broadcast_if_small(entries.select("id", name.alias("label")))


HEROES = Dictionary(kind="heroes", table="hero_catalog", token="npc_hero_")
ITEMS = Dictionary(kind="items", table="item_catalog", token="item_")


def to_display_name_lookup(items: DataFrame) -> DataFrame:
    """Build a lookup table from item id to display name."""
    return broadcast_if_small(items.selectExpr("id", "localized_name AS label"))


def read_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed lookup table of hero names."""
    return HEROES.short_names(HEROES.deployed(spark, data_dir))


def read_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed lookup table of internal item names."""
    return ITEMS.short_names(ITEMS.deployed(spark, data_dir))


def read_item_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed lookup table of item display names."""
    return to_display_name_lookup(ITEMS.deployed(spark, data_dir))


def resolve_hero_names(rows: DataFrame, heroes: DataFrame) -> DataFrame:
    """Look up the name for each row's ``hero_id`` as the ``hero`` column."""
    return lookup(rows, heroes, {"hero_id": "hero"})


def resolve_item_names(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Replace the ids in the ten item columns with item names."""
    return lookup(rows, items, {slot: slot for slot in ITEM_SLOTS})
