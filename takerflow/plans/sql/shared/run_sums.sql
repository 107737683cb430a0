-- Volume and trades per run, traded minute and side.
SELECT run_id, exch_id, symbol, minute_kst,
    coalesce(sum(qty) FILTER (side = 'Buy'), 0) AS taker_buy_volume,
    coalesce(sum(qty) FILTER (side = 'Sell'), 0) AS taker_sell_volume,
    count(*) FILTER (side = 'Buy') AS buy_count,
    count(*) FILTER (side = 'Sell') AS sell_count
FROM run_trades
WHERE side IS NOT NULL
GROUP BY ALL
