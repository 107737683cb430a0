WITH counted AS (
    SELECT run_id, exchange_name, symbol, minute_kst, side, qty
    FROM decoded
    QUALIFY row_number() OVER (
        PARTITION BY run_id, exchange_name, symbol, trade_id,
            if(trade_id IS NULL, (time_kst, side, qty_text), NULL)
        ORDER BY poll_id, record_no
    ) = 1
),
series AS (
    SELECT run_id, exchange_name, symbol, side, minute_kst, coalesce(sum(qty), 0) AS volume
    FROM (
        SELECT run_id, exchange_name, symbol, side,
            unnest(generate_series(min(minute_kst), max(minute_kst), INTERVAL 1 MINUTE))
                AS minute_kst
        FROM counted
        GROUP BY run_id, exchange_name, symbol, side
    )
    LEFT JOIN counted USING (run_id, exchange_name, symbol, side, minute_kst)
    GROUP BY ALL
)
SELECT run_id, exchange_name, symbol, minute_kst,
    b.volume AS taker_buy_volume, s.volume AS taker_sell_volume
FROM series b
JOIN series s USING (run_id, exchange_name, symbol, minute_kst)
WHERE b.side = 'Buy' AND s.side = 'Sell'
