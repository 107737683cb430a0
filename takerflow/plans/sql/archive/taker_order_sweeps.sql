SELECT exchange_name, symbol, time_utc, side,
    count(*) AS fills,
    min(trade_id) AS first_trade_id,
    max(trade_id) AS last_trade_id,
    sum(amount) AS volume,
    min(price) FILTER (price > 0 AND isfinite(price)) AS low_price,
    max(price) FILTER (price > 0 AND isfinite(price)) AS high_price
FROM archived
WHERE side IN ('Buy', 'Sell')
GROUP BY ALL
HAVING fills > 1
