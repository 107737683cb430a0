SELECT DISTINCT poll_id, record_no, symbol, trade_id, time_utc, time_kst, side, price, qty, quote_qty
FROM decoded
WHERE exchange_name = 'binance'
