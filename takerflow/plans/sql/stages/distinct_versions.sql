SELECT DISTINCT exchange_name, symbol, minute_kst, created_at FROM marked_rows WHERE stale
