SELECT * EXCLUDE (origin, arrival) FROM served_rows WHERE origin = 'export'
