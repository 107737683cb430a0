SELECT exchange_name, symbol, trade_id, row_no FROM numbered_trades
