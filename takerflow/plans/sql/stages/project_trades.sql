SELECT exch_id, symbol, trade_id, time_kst, side, qty FROM polled WHERE usable
