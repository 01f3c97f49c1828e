-- Every detail call with the fields of its result, null if the body is unreadable.
SELECT fetch_id, requested_match_id, fetched_at, result.*
FROM (
    SELECT *, json_transform(CASE WHEN json_valid(body) THEN body -> 'result' END, '{
        "radiant_win": "BOOLEAN", "duration": "INT", "start_time": "BIGINT",
        "match_id": "BIGINT", "cluster": "INT", "lobby_type": "INT", "players": ["JSON"]
    }') AS result
    FROM match_documents
)
