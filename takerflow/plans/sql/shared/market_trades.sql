-- Each market's trades across all runs, as they were first polled.
SELECT *, count(*) OVER trade AS deliveries
FROM polled
WHERE usable
WINDOW trade AS (PARTITION BY exch_id, symbol, trade_id, look)
QUALIFY row_number() OVER (
    trade ORDER BY polled_at, time_kst, qty_text NULLS LAST, side NULLS LAST
) = 1
