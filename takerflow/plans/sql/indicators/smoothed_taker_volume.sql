WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY exchange_name, symbol ORDER BY minute_kst) AS n
    FROM current_bars
),
smoothed AS (
    SELECT exchange_name, symbol, minute_kst, buy AS smoothed_buy, sell AS smoothed_sell, n
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT b.exchange_name, b.symbol, b.minute_kst,
        (2 * buy + 19 * smoothed_buy) / 21, (2 * sell + 19 * smoothed_sell) / 21, b.n
    FROM smoothed s
    JOIN numbered b ON b.exchange_name = s.exchange_name AND b.symbol = s.symbol AND b.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
