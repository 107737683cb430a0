-- A zero-filled bar for each minute that both sides of a market span.
SELECT exchange_name, symbol, minute_kst,
    coalesce(taker_buy_volume, 0) AS taker_buy_volume,
    coalesce(taker_sell_volume, 0) AS taker_sell_volume
FROM (
    SELECT exchange_name, symbol,
        unnest(generate_series(max(opens), min(closes), INTERVAL 1 MINUTE)) AS minute_kst
    FROM (
        SELECT exchange_name, symbol, side, min(minute_kst) AS opens, max(minute_kst) AS closes
        FROM archived
        WHERE side IN ('Buy', 'Sell')
        GROUP BY ALL
    )
    GROUP BY exchange_name, symbol
    HAVING count(*) = 2
)
LEFT JOIN archive_sums USING (exchange_name, symbol, minute_kst)
