WITH points AS (
    SELECT exchange_name, symbol, minute_kst,
        sum(if(side = 'Buy', qty, -qty)) / sum(qty) AS x,
        10000 * ln(
            last(price ORDER BY time_utc, trade_id) / first(price ORDER BY time_utc, trade_id)
        ) AS y
    FROM sized
    WHERE price > 0 AND isfinite(price)
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT exchange_name, symbol,
    count(*) AS point_count,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY ALL
HAVING count(*) >= 10 AND min(x) < max(x)
