SELECT exchange_name, symbol,
    previous + INTERVAL 1 MINUTE AS first_missing_kst,
    minute_kst - INTERVAL 1 MINUTE AS last_missing_kst,
    date_diff('minute', previous, minute_kst) - 1 AS missing_minutes
FROM (
    SELECT *,
        lag(minute_kst) OVER (PARTITION BY exchange_name, symbol ORDER BY minute_kst) AS previous
    FROM stored
)
WHERE missing_minutes > 0
