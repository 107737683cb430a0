SELECT * EXCLUDE (row_no), row_no::INTEGER AS row_no FROM numbered_trades WHERE row_no <= 1000
