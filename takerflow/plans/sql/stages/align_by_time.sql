SELECT * EXCLUDE (exchange_name, created_at) FROM run_bars
