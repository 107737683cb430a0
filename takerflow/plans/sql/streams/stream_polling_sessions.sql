WITH marked AS (
    SELECT *,
        coalesce(epoch_us(polled_at) - epoch_us(lag(polled_at) OVER market) > 300000000, true)
            AS opens
    FROM (SELECT DISTINCT poll_id, run_id, exchange_name, symbol, polled_at FROM payloads)
    WINDOW market AS (PARTITION BY exchange_name, symbol ORDER BY polled_at)
)
SELECT exchange_name, symbol, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
    count(*) AS polls, count(DISTINCT run_id) AS runs
FROM (
    SELECT *,
        sum(opens::INTEGER) OVER (PARTITION BY exchange_name, symbol ORDER BY polled_at) AS number
    FROM marked
)
GROUP BY exchange_name, symbol, number
