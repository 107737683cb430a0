SELECT * FROM run_sums
