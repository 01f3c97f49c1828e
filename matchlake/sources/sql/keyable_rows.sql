-- The after images that a table keyed by match and hero can take.
SELECT * FROM after_rows WHERE match_id IS NOT NULL AND hero IS NOT NULL
