SELECT exchange_name, symbol, trade_id, time_utc, side, price, qty
FROM archived
WHERE exchange_name = 'bitmex'
ORDER BY time_utc, trade_id, symbol
LIMIT 1000
