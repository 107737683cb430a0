-- Each run's zero-filled series per side, with the place n of each minute in it.
SELECT run_id, exch_id, symbol, side, minute_kst,
    coalesce(sum(qty), 0) AS volume,
    count(deliveries) AS trade_count,
    row_number() OVER (PARTITION BY run_id, exch_id, symbol, side ORDER BY minute_kst) AS n
FROM (
    SELECT run_id, exch_id, symbol, side,
        unnest(generate_series(min(minute_kst), max(minute_kst), INTERVAL 1 MINUTE)) AS minute_kst
    FROM run_trades
    WHERE side IS NOT NULL
    GROUP BY run_id, exch_id, symbol, side
)
LEFT JOIN run_trades USING (run_id, exch_id, symbol, side, minute_kst)
GROUP BY run_id, exch_id, symbol, side, minute_kst
