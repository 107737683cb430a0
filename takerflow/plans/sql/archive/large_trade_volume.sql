WITH thresholds AS (
    SELECT exchange_name, symbol, min(qty) AS threshold_qty
    FROM (
        SELECT *
        FROM sized
        QUALIFY 100 * count(*) OVER (PARTITION BY exchange_name, symbol ORDER BY qty)
            >= 99 * count(*) OVER (PARTITION BY exchange_name, symbol)
    )
    GROUP BY ALL
)
SELECT exchange_name, symbol, date_trunc('hour', time_kst) AS hour_kst, threshold_qty,
    count(*) FILTER (qty > threshold_qty) AS large_trades,
    sum(if(qty > threshold_qty AND side = 'Buy', qty, 0)) AS large_buy,
    sum(if(qty > threshold_qty AND side = 'Sell', qty, 0)) AS large_sell,
    sum(if(qty <= threshold_qty AND side = 'Buy', qty, 0)) AS other_buy,
    sum(if(qty <= threshold_qty AND side = 'Sell', qty, 0)) AS other_sell
FROM sized
JOIN thresholds USING (exchange_name, symbol)
GROUP BY ALL
