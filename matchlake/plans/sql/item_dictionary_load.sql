SELECT id, replace(name, 'item_', '') AS name, localized_name, pull_id
FROM pulled_entries WHERE kind = 'items'
