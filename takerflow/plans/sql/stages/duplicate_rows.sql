SELECT * EXCLUDE (stale) FROM marked_rows WHERE row_count > 1
