WITH counted AS (
    SELECT DISTINCT run_id, exchange_name, symbol, time_kst, minute_kst, side, qty_text, qty,
        if(exchange_name = 'bybit', trade_id, NULL) AS trade_id
    FROM decoded
),
series AS (
    SELECT run_id, exchange_name, symbol, side, minute_kst, coalesce(sum(qty), 0) AS volume,
        row_number() OVER (PARTITION BY run_id, exchange_name, symbol, side ORDER BY minute_kst) AS n
    FROM (
        SELECT run_id, exchange_name, symbol, side,
            unnest(generate_series(min(minute_kst), max(minute_kst), INTERVAL 1 MINUTE))
                AS minute_kst
        FROM counted
        GROUP BY run_id, exchange_name, symbol, side
    )
    LEFT JOIN counted USING (run_id, exchange_name, symbol, side, minute_kst)
    GROUP BY run_id, exchange_name, symbol, side, minute_kst
)
SELECT run_id, exchange_name, symbol, b.minute_kst,
    b.volume AS taker_buy_volume, s.volume AS taker_sell_volume
FROM series b
JOIN series s USING (run_id, exchange_name, symbol, n)
WHERE b.side = 'Buy' AND s.side = 'Sell'
