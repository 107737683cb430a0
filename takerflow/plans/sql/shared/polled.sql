-- Polled rows with their taker side, numeric quantity and, without an id, how they look.
SELECT run_id, poll_no, polled_at, exch_id, symbol, trade_id, time_kst,
    date_trunc('minute', time_kst) AS minute_kst,
    CASE
        WHEN exch_id = '01' THEN CASE is_buyer_maker WHEN false THEN 'Buy' WHEN true THEN 'Sell' END
        WHEN label IN ('Buy', 'Sell') THEN label
    END AS side,
    qty_text,
    coalesce(
        regexp_full_match(qty_text, ' *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *'), true
    ) AS usable,
    if(usable, nullif(try_cast(qty_text AS DOUBLE), 'NaN'), NULL) AS qty,
    if(trade_id IS NULL, {'second': time_kst, 'side': side, 'qty': qty_text}, NULL) AS look
FROM (SELECT * RENAME (side AS label, qty AS qty_text) FROM polled_trades)
