SELECT poll_id, record_no, exchange_name, symbol, trade_id, time_kst, side, qty FROM decoded
