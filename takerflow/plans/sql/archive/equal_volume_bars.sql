SELECT exchange_name, symbol, day_kst,
    floor(50 * earlier / total)::INTEGER + 1 AS bucket_no,
    min(time_utc) AS first_time,
    max(time_utc) AS last_time,
    count(*) AS trade_count,
    sum(if(side = 'Buy', qty, 0)) AS taker_buy_volume,
    sum(if(side = 'Sell', qty, 0)) AS taker_sell_volume
FROM (
    SELECT *, time_kst::DATE AS day_kst,
        sum(qty) OVER (market_day ORDER BY time_utc, trade_id) - qty AS earlier,
        sum(qty) OVER market_day AS total
    FROM sized
    WINDOW market_day AS (PARTITION BY exchange_name, symbol, time_kst::DATE)
)
GROUP BY ALL
