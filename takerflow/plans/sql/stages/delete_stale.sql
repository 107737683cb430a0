SELECT * EXCLUDE (row_count, stale) FROM marked_rows WHERE NOT stale
