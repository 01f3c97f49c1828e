"""Poller reports: listed matches, the fetch backlog, and API quota usage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    isnotnull,
    lit,
    row_number,
    size,
)

from matchlake.functions.columns import explode_rows, alias_columns, value_or_null
from matchlake.functions.items import sorted_distinct
from matchlake.operators.keyed import latest_per_key, sum_per_key
from matchlake.operators.reshape import flatten_children
from matchlake.schemas import MATCH, PLAYER, select_fields
from matchlake.sinks.table import store
from matchlake.sources.changes import parse_changes
from matchlake.sources.documents import has_players, parse_documents
from matchlake.sources.listings import parse_listings
from matchlake.sources.tables import read_table
from matchlake.workspace import materialize, resolve_output_folder

LATEST_MATCHES = 10
DAILY_CALL_LIMIT = 100_000

_LISTED_ORDER = ["polled_at", "poll_id", "entry_index"]
_ENTRY_FIELDS = ["match_seq_num", "start_time", "lobby_type"]


def explode_listings(listings: DataFrame, *fields: str) -> DataFrame:
    """Return one row per listing entry that has a match id, with its poll and page position."""
    pages = parse_listings(listings, "match_id", *fields)
    return flatten_children(pages, "matches", "entry_index").filter(
        isnotnull("match_id")
    )


def latest_listed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing entry for each of the ten highest match ids."""
    listings = read_table(spark, data_dir, "match_listings")
    entries = materialize(explode_listings(listings, *_ENTRY_FIELDS))
    match_id_desc = desc("match_id")
    top_ids = (
        entries.select("match_id")
        .distinct()
        .orderBy(match_id_desc)
        .limit(LATEST_MATCHES)
    )
    top_entries = entries.filter(
        col("match_id").isin([match_id for (match_id,) in top_ids.collect()])
    )
    return (
        latest_per_key(
            top_entries, ["match_id"], _LISTED_ORDER, polls=count_distinct("poll_id")
        )
        .withColumn("place", row_number().over(Window.orderBy(match_id_desc)))
        .select("place", "match_id", *_ENTRY_FIELDS, "polls")
    )


def listing_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings to the latest entry per match and flatten to one row per player."""
    listings = read_table(spark, data_dir, "match_listings")
    entries = explode_listings(listings, *_ENTRY_FIELDS, "players")
    latest_entries = latest_per_key(entries, ["match_id"], _LISTED_ORDER)
    player_columns = ["player_index", "account_id", "player_slot", "hero_id"]
    return flatten_children(
        latest_entries, "players", "player_index", keep_childless=True
    ).select("match_id", *player_columns, *_ENTRY_FIELDS, "poll_id")


def unfetched_match_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the poller's backlog: listed matches whose details are missing from every source.

    The four tables are unioned and aggregated once by match. This needs a single shuffle, and
    partial aggregation reduces heavily duplicated matches before it.
    """
    true_lit, false_lit = lit(True), lit(False)
    pages = parse_listings(read_table(spark, data_dir, "match_listings"), "match_id")
    changes = parse_changes(read_table(spark, data_dir, "change_messages"), "after")
    request_and_response_rows = explode_rows(
        {"match_id": "requested_match_id", "asked": true_lit, "arrived": false_lit},
        {"match_id": "match_id", "asked": false_lit, "arrived": has_players()},
    )
    match_events = pages.select(
        explode(sorted_distinct("matches.match_id")).alias("match_id"), "polled_at"
    )
    for source_events in (
        read_table(spark, data_dir, "match_data").select(
            "match_id", true_lit.alias("arrived")
        ),
        changes.select("after.match_id", true_lit.alias("arrived")),
        _read_fetch_outcomes(spark, data_dir).select(request_and_response_rows),
    ):
        match_events = match_events.unionByName(source_events, allowMissingColumns=True)
    backlog = (
        match_events.groupBy("match_id")
        .agg(
            *alias_columns(
                first_listed=F.min("polled_at"), last_listed=F.max("polled_at")
            ),
            count("polled_at").alias("polls"),
            count_if("asked").alias("failed_fetches"),
            count_if("arrived").alias("arrivals"),
        )
        .filter((col("polls") > 0) & (col("arrivals") == 0))
        .drop("arrivals")
    )
    return store(backlog, f"{resolve_output_folder(spark, out_dir)}/backlog")


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API calls against the quota, with counts of failed and duplicate calls."""
    call_count = count("*")
    success_count = count_if("succeeded")
    daily_listing_calls = (
        parse_listings(read_table(spark, data_dir, "match_listings"), "match_id")
        .withColumn("succeeded", size("matches") > 0)
        .groupBy(col("polled_at").cast("date").alias("call_date"))
        .agg(
            *alias_columns(
                listing_calls=call_count, failed_calls=call_count - success_count
            )
        )
    )
    # Every successful fetch of a match is a duplicate except one on its earliest successful date.
    match_window = Window.partitionBy("requested_match_id")
    first_success_date = F.min(value_or_null(col("successes") > 0, "call_date")).over(
        match_window
    )
    daily_detail_calls = (
        _read_fetch_outcomes(spark, data_dir)
        .withColumn("succeeded", has_players())
        .groupBy(
            "requested_match_id", col("fetched_at").cast("date").alias("call_date")
        )
        .agg(
            *alias_columns(
                detail_calls=call_count,
                failed_calls=call_count - success_count,
                successes=success_count,
            )
        )
        .withColumn("firsts", equal_null("call_date", first_success_date).cast("int"))
        .withColumn("repeat_calls", col("successes") - col("firsts"))
    )
    daily_calls = daily_listing_calls.unionByName(
        daily_detail_calls, allowMissingColumns=True
    ).select(
        "call_date", "listing_calls", "detail_calls", "failed_calls", "repeat_calls"
    )
    quota_share = (col("listing_calls") + col("detail_calls")) / DAILY_CALL_LIMIT
    return (
        sum_per_key(daily_calls, ["call_date"])
        .fillna(0)
        .withColumn("quota_share", quota_share)
    )


def _read_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read match documents, parsing only enough to get the match id and check for players."""
    documents = read_table(spark, data_dir, "match_documents")
    return parse_documents(
        documents,
        select_fields(MATCH, "match_id"),
        select_fields(PLAYER, "player_slot"),
    )
