SELECT run_id, exch_id, symbol, trade_id, time_kst, side, qty, deliveries FROM run_trades
