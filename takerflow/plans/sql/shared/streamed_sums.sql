-- Volume and trades per market and traded minute in the responses, each trade once.
SELECT exchange_name, symbol, minute_kst,
    coalesce(sum(qty) FILTER (side = 'Buy'), 0) AS taker_buy_volume,
    coalesce(sum(qty) FILTER (side = 'Sell'), 0) AS taker_sell_volume,
    count(*) FILTER (side = 'Buy') AS buy_count,
    count(*) FILTER (side = 'Sell') AS sell_count
FROM (
    SELECT DISTINCT exchange_name, symbol, trade_id, time_kst, minute_kst, side, qty_text, qty
    FROM decoded
    WHERE side IS NOT NULL
)
GROUP BY ALL
