WITH flows AS (
    SELECT *, (buy - sell) / (buy + sell) AS imbalance FROM current_bars WHERE buy + sell > 0
)
SELECT a.symbol, a.exchange_name AS exchange_a, b.exchange_name AS exchange_b, lag_minutes,
    count(*) AS pair_count,
    if(
        min(a.imbalance) < max(a.imbalance) AND min(b.imbalance) < max(b.imbalance),
        corr(a.imbalance, b.imbalance),
        NULL
    ) AS correlation
FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_minutes FROM flows) a
JOIN flows b
    ON b.symbol = a.symbol AND b.exchange_name > a.exchange_name
    AND b.minute_kst = a.minute_kst + to_minutes(lag_minutes)
GROUP BY ALL
HAVING count(*) >= 10
