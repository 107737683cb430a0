WITH priced AS (SELECT * FROM archived WHERE price > 0 AND isfinite(price)),
quotes AS (
    SELECT symbol, time_kst AS quoted_at, arg_max(price, trade_id) AS quote
    FROM priced
    WHERE exchange_name = 'binance'
    GROUP BY ALL
)
SELECT exchange_name, t.symbol, side, date_trunc('hour', time_kst) AS hour_kst,
    count(*) AS trade_count,
    count(*) FILTER (quoted_at >= time_kst - INTERVAL 60 SECOND) AS matched_trades,
    avg(price / quote) FILTER (quoted_at >= time_kst - INTERVAL 60 SECOND) AS mean_price_ratio
FROM priced t
ASOF LEFT JOIN quotes q ON t.symbol = q.symbol AND time_kst >= quoted_at
WHERE exchange_name != 'binance' AND side IN ('Buy', 'Sell')
GROUP BY ALL
