"""Data quality audits for the source table and the documents it was loaded from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from matchlake.functions.columns import bigint, is_distinct_from, alias_columns, sum_if
from matchlake.functions.players import (
    STANDARD_SLOTS,
    in_standard_slot,
    has_picked_hero,
    player_win,
)
from matchlake.operators.keyed import count_duplicates
from matchlake.schemas import (
    BOOLEAN,
    INT,
    MATCH,
    SOURCE_ROW,
    select_fields,
    build_struct,
)
from matchlake.sources.documents import (
    get_latest_per_match,
    parse_documents,
    player_rows,
)
from matchlake.sources.matches import read_source_rows
from matchlake.sources.tables import read_table
from matchlake.workspace import materialize

_MATCH_LEVEL_COLUMNS = [name for name in MATCH.names if name != "match_id"]
_VIOLATION_COLUMNS = [
    "missing_slots",
    "odd_slot_rows",
    "conflicting_slots",
    "repeated_heroes",
    "mixed_columns",
]


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List matches that lack exactly ten consistent player rows, with counts per violation."""
    versions = count_duplicates(
        read_source_rows(spark, data_dir).filter(isnotnull("match_id"))
    )
    has_duplicates = col("stored_rows") > col("distinct_rows")
    return (
        _count_slot_violations(versions)
        .join(_count_duplicate_heroes(versions), "match_id")
        .filter(has_duplicates | (greatest(*_VIOLATION_COLUMNS) > 0) | col("no_result"))
        .select(
            "match_id", "stored_rows", "distinct_rows", *_VIOLATION_COLUMNS, "no_result"
        )
    )


def document_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each match's latest document with its source table rows, ignoring duplicates."""
    documents = materialize(
        get_latest_per_match(
            parse_documents(read_table(spark, data_dir, "match_documents"))
        )
    )
    row = struct(*SOURCE_ROW.names).alias("row")
    expected = player_rows(documents).select(
        row, "fetch_id", lit(False).alias("stored")
    )
    actual = (
        read_source_rows(spark, data_dir)
        .join(documents.select("match_id"), "match_id", "left_semi")
        .select(row, lit(True).alias("stored"))
    )
    status = (
        when(col("in_both") + col("only_in_table") == 0, "missing")
        .when(col("only_in_table") > 0, "different")
        .when(col("only_in_document") > 0, "incomplete")
        .otherwise("equal")
    )
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("row")
        .agg(*alias_columns(fetch_id=F.max("fetch_id"), stored=bool_or("stored")))
        .groupBy("row.match_id")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            count_if(col("stored") & isnotnull("fetch_id")).alias("in_both"),
            count_if(~col("stored")).alias("only_in_document"),
            count_if(isnull("fetch_id")).alias("only_in_table"),
        )
        .withColumn("status", status)
    )


def outcome_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the serving and reporting win rules against the documents' winner flag."""
    parsed = parse_documents(
        read_table(spark, data_dir, "match_documents"),
        select_fields(MATCH, "radiant_win"),
        build_struct(player_slot=INT, custom_game=build_struct(winner=BOOLEAN)),
    )
    win_flags = alias_columns(
        stream_win=player_win(missing_result_is_dire_win=True),
        batch_win=player_win(),
        reported_win="custom_game.winner",
    )
    return (
        player_rows(parsed)
        .groupBy(*win_flags)
        .agg(*alias_columns(players=count("*"), documents=count_distinct("fetch_id")))
    )


def _count_slot_violations(versions: DataFrame) -> DataFrame:
    min_exprs = [F.min(name).alias(f"min_{name}") for name in _MATCH_LEVEL_COLUMNS]
    max_exprs = [F.max(name).alias(f"max_{name}") for name in _MATCH_LEVEL_COLUMNS]
    mismatch_flags = [
        is_distinct_from(F.min(f"min_{name}"), F.max(f"max_{name}")).cast("int")
        for name in _MATCH_LEVEL_COLUMNS
    ]
    is_invalid_slot = isnull("player_slot") | ~in_standard_slot()
    has_conflict = isnotnull("player_slot") & (col("versions") > 1)
    return (
        versions.groupBy("match_id", "player_slot")
        .agg(
            *alias_columns(copies=F.sum("copies"), versions=count("*")),
            *min_exprs,
            *max_exprs,
        )
        .groupBy("match_id")
        .agg(
            F.sum("copies").alias("stored_rows"),
            F.sum("versions").alias("distinct_rows"),
            (len(STANDARD_SLOTS) - count_if(~is_invalid_slot)).alias("missing_slots"),
            sum_if(is_invalid_slot, "versions").alias("odd_slot_rows"),
            count_if(has_conflict).alias("conflicting_slots"),
            sum(mismatch_flags, bigint(0)).alias("mixed_columns"),
            (count("min_radiant_win") == 0).alias("no_result"),
        )
    )


def _count_duplicate_heroes(versions: DataFrame) -> DataFrame:
    # Referencing ``copies`` here too lets both consumers of ``versions`` share a scan and shuffle.
    in_multiple_slots = (F.sum("copies") > 1) & (
        F.min("player_slot") != F.max("player_slot")
    )
    return (
        versions.groupBy("match_id", "hero_id")
        .agg((has_picked_hero() & in_multiple_slots).alias("repeated"))
        .groupBy("match_id")
        .agg(count_if("repeated").alias("repeated_heroes"))
    )
