SELECT fetch_id, requested_match_id, count(msg_offset) AS inserts,
       min(msg_offset) AS first_offset, min(msg_time) AS first_seen
FROM match_documents
LEFT JOIN after_rows
  ON op = 'c' AND match_id = requested_match_id
 AND msg_time BETWEEN fetched_at AND fetched_at + INTERVAL 600 SECOND
GROUP BY ALL
