WITH silences AS (
    SELECT exchange_name, symbol,
        lag(time_utc) OVER (PARTITION BY exchange_name, symbol ORDER BY time_utc) AS silent_from,
        time_utc AS silent_until
    FROM archived
    QUALIFY epoch_us(silent_until) - epoch_us(silent_from) >= 180000000
)
SELECT s.exchange_name, s.symbol, silent_from, silent_until, count(*) AS trades_elsewhere
FROM silences s
JOIN archived t
    ON t.symbol = s.symbol AND t.exchange_name != s.exchange_name
    AND t.time_utc > silent_from AND t.time_utc < silent_until
GROUP BY ALL
HAVING count(*) >= 10
