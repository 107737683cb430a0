SELECT DISTINCT poll_id, record_no, exchange_name, exch_id, symbol, trade_id, time_utc, time_kst,
    side, price, qty, quote_qty
FROM decoded
