-- The newest usable pull of each dictionary.
SELECT kind, pull_id, entries
FROM (
    SELECT *, json_transform(CASE WHEN json_valid(body) THEN body -> 'result' -> kind END,
        '[{"id": "BIGINT", "name": "VARCHAR", "localized_name": "VARCHAR"}]') AS entries
    FROM catalog_documents WHERE kind IN ('heroes', 'items')
)
WHERE len(entries) > 0
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY pulled_at DESC, pull_id DESC) = 1
