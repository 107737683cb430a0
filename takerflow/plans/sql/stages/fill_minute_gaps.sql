SELECT * EXCLUDE (n) FROM run_series
