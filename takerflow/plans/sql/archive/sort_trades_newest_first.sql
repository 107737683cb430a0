SELECT * FROM numbered_trades
