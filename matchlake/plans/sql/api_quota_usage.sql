SELECT CAST(called_at AS DATE) AS call_date,
       count(*) FILTER (WHERE is_listing) AS listing_calls,
       count(*) FILTER (WHERE NOT is_listing) AS detail_calls,
       count(*) FILTER (WHERE ok IS NOT TRUE) AS failed_calls,
       count(*) FILTER (WHERE ok AND attempt > 1) AS repeat_calls,
       count(*) / 100000 AS quota_share
FROM (
    SELECT polled_at AS called_at, true AS is_listing, len(matches) > 0 AS ok, 1 AS attempt
    FROM polls
    UNION ALL
    SELECT fetched_at, false, len(players) > 0,
           row_number() OVER (PARTITION BY requested_match_id, len(players) > 0
                              ORDER BY fetched_at, fetch_id)
    FROM fetches
)
GROUP BY ALL
