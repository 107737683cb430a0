SELECT exchange_name, symbol, side, minute_kst,
    coalesce(sum(amount), 0) AS volume, count(trade_id) AS trade_count
FROM (
    SELECT exchange_name, symbol, side,
        unnest(generate_series(min(minute_kst), max(minute_kst), INTERVAL 1 MINUTE)) AS minute_kst
    FROM archived
    WHERE side IN ('Buy', 'Sell')
    GROUP BY exchange_name, symbol, side
)
LEFT JOIN archived USING (exchange_name, symbol, side, minute_kst)
GROUP BY ALL
