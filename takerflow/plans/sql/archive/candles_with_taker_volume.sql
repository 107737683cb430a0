SELECT exchange_name, symbol, minute_kst,
    first(price ORDER BY time_utc, trade_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY time_utc, trade_id) AS close_price,
    sum(amount) AS volume,
    sum(if(side = 'Buy', amount, 0)) AS taker_buy_volume,
    sum(if(side = 'Sell', amount, 0)) AS taker_sell_volume,
    sum(price * amount) / nullif(sum(amount), 0) AS vwap
FROM archived
WHERE price > 0 AND isfinite(price)
GROUP BY ALL
