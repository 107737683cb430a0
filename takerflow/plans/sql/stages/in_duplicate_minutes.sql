SELECT * EXCLUDE (row_count, stale) FROM marked_rows WHERE row_count > 1
