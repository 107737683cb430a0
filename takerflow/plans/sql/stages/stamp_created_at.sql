SELECT * EXCLUDE (exchange_name) FROM run_bars
