SELECT exchange_name, symbol,
    min(minute_kst) AS first_minute_kst,
    max(minute_kst) AS last_minute_kst,
    leading_side,
    count(*) AS streak_minutes,
    sum(buy) AS taker_buy_volume,
    sum(sell) AS taker_sell_volume
FROM (
    SELECT *, if(buy > sell, 'Buy', 'Sell') AS leading_side,
        minute_kst - to_minutes(
            row_number() OVER (PARTITION BY exchange_name, symbol, buy > sell ORDER BY minute_kst)
        ) AS streak
    FROM current_bars
    WHERE buy != sell
)
GROUP BY exchange_name, symbol, leading_side, streak
HAVING count(*) >= 5
