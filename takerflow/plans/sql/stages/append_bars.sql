SELECT * EXCLUDE (run_id, exch_id, created_at) FROM run_bars WHERE exchange_name IS NOT NULL
