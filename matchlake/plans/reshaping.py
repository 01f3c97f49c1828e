"""Reshape raw match documents into alternatives to the source table layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size
from pyspark.sql.types import StructType

from matchlake.functions.players import STANDARD_SLOTS
from matchlake.operators.path_spec import Spec, reshape
from matchlake.operators.reshape import pivot_by_position
from matchlake.schemas import LONG, MATCH, PLAYER, build_struct
from matchlake.sources.documents import has_players, parse_documents
from matchlake.sources.tables import read_table


def build_nested_spec(parent_path: str, schema: StructType) -> Spec:
    """Build a spec that extracts each ``schema`` field under ``parent_path``, keeping its name."""
    return {
        field.name: {
            "path": f"{parent_path}.{field.name}",
            "type": field.dataType.simpleString(),
        }
        for field in schema
    }


PLAYER_ROW_SPEC: Spec = {
    "player_index": {"position": "result.players[*]"},
    **build_nested_spec("result.players[*]", PLAYER),
    **build_nested_spec("result", MATCH),
}


def spec_driven_reshape(
    spark: SparkSession, data_dir: str, spec: Spec = PLAYER_ROW_SPEC
) -> DataFrame:
    """Reshape match documents using a path spec. The default spec produces source table rows."""
    return reshape(
        read_table(spark, data_dir, "match_documents"), "body", spec, ["fetch_id"]
    )


def wide_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each document with players into one wide row with ``p1_`` to ``p10_`` columns.

    ``player_count`` identifies documents with more or fewer than ten players.
    """
    match_schema = build_struct(MATCH, match_seq_num=LONG)
    matches = (
        parse_documents(read_table(spark, data_dir, "match_documents"), match_schema)
        .filter(has_players())
        .select(
            "fetch_id",
            size("players").alias("player_count"),
            *match_schema.names,
            "players",
        )
    )
    return pivot_by_position(matches, "players", len(STANDARD_SLOTS))
