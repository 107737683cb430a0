SELECT exchange_name, symbol,
    count(*) AS stored_minutes,
    max(minute_kst) AS last_minute_kst,
    count(*) / (date_diff('minute', min(minute_kst), max(minute_kst)) + 1) AS coverage,
    date_diff('minute', max(minute_kst), max(max(minute_kst)) OVER ()) AS minutes_behind,
    median(delay) AS median_delay_s,
    max(delay) AS max_delay_s
FROM (
    SELECT exchange_name, symbol, minute_kst,
        (epoch_us(min(created_at)) - epoch_us(minute_kst - INTERVAL 9 HOUR)) / 1e6 AS delay
    FROM stored
    GROUP BY exchange_name, symbol, minute_kst
)
GROUP BY exchange_name, symbol
