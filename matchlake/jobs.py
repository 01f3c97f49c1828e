"""Registry of the jobs that run on a folder of input tables, keyed by name.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``out_dir``, which defaults to a temporary directory.
"""

from matchlake.models import archetypes, draft, gold_rate, leaver_risk, recommendations
from matchlake.plans import (
    audits,
    day_table,
    dictionaries,
    history,
    ingestion,
    listings,
    relabel,
    replication,
    reshaping,
    serving_upkeep,
    topic_reports,
    topic_schema,
)
from matchlake.reports import (
    estimates,
    heroes,
    items,
    matches,
    players,
    ratings,
    social,
)
from matchlake.streaming import (
    archive,
    assembly,
    capture_check,
    dashboard,
    day_feed,
    drills,
    end_to_end,
    quarantine,
    reconciliation,
    redelivery,
    sampled_serving,
    serving,
    sessions,
    standings,
    trending,
    volume,
)

JOBS = {
    job.__name__: job
    for job in (
        archive.change_log_archive,
        assembly.live_match_assembly,
        capture_check.live_fetch_capture_join,
        dashboard.dashboard_refresh,
        day_feed.live_day_table,
        drills.stream_serving_restart,
        drills.stream_start_latest,
        end_to_end.documents_to_serving,
        quarantine.change_message_quarantine,
        redelivery.live_redelivery_dedup,
        redelivery.stream_serving_append_once,
        serving.stream_serving_upsert,
        serving.stream_serving_log_order,
        serving.stream_serving_with_history,
        serving.stream_serving_append,
        serving.rejected_message_replay,
        sessions.live_player_sessions,
        standings.live_hero_scoreboard,
        trending.live_trending_heroes,
        volume.live_hourly_volume,
        audits.outcome_flag_audit,
        audits.match_integrity_audit,
        audits.document_source_reconciliation,
        day_table.batch_day_rows,
        day_table.day_table_load,
        day_table.day_table_newest_page,
        day_table.day_key_collapse_audit,
        dictionaries.hero_dictionary_load,
        dictionaries.item_dictionary_load,
        dictionaries.unknown_id_report,
        dictionaries.dictionary_refresh_merge,
        estimates.approx_active_players,
        estimates.approx_hero_farm_quantiles,
        estimates.approx_popular_builds,
        heroes.hero_scoreboard,
        heroes.hero_win_by_duration,
        heroes.hero_daily_trend,
        heroes.hero_matchups,
        heroes.hero_synergy,
        heroes.hero_combat_stats,
        heroes.hero_skill_openings,
        history.row_version_history,
        ingestion.land_match_rows,
        ingestion.poll_and_land_latest,
        items.item_scoreboard,
        items.hero_top_items,
        items.frequent_item_sets,
        listings.latest_listed_matches,
        listings.listing_player_rows,
        listings.unfetched_match_backlog,
        listings.api_quota_usage,
        matches.side_win_rate_cube,
        matches.leaver_impact,
        matches.peak_concurrent_matches,
        matches.gold_lead_win_rate,
        players.player_career_summary,
        players.player_win_streaks,
        players.weekly_retention_cohorts,
        players.player_farm_percentile,
        reconciliation.serving_source_reconciliation,
        sampled_serving.stream_serving_from_sample,
        ratings.hero_strength_ratings,
        ratings.player_weekly_ratings,
        relabel.serving_relabel,
        replication.source_replica_sync,
        replication.keyed_merge_with_deletes,
        replication.source_table_dedup,
        reshaping.spec_driven_reshape,
        reshaping.wide_match_rows,
        serving_upkeep.source_table_backfill,
        serving_upkeep.upsert_last_batch_wins,
        serving_upkeep.serving_incremental_pull,
        serving_upkeep.serving_log_compaction,
        social.similar_hero_pools,
        social.teammate_groups,
        topic_reports.after_image_rows,
        topic_reports.updated_column_counts,
        topic_reports.capture_lag_by_hour,
        topic_schema.schema_from_sample,
        topic_schema.sampled_after_images,
        topic_schema.schema_drift_report,
        archetypes.build_archetypes,
        draft.draft_win_model,
        gold_rate.gold_rate_model,
        leaver_risk.leaver_risk_model,
        recommendations.hero_recommendations,
    )
}
