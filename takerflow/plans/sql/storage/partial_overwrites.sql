WITH totals AS (
    SELECT exchange_name, symbol, minute_kst, created_at,
        if(NOT isnan(taker_buy_volume), taker_buy_volume, 0)
            + if(NOT isnan(taker_sell_volume), taker_sell_volume, 0) AS total
    FROM stored
)
SELECT exchange_name, symbol, minute_kst,
    buy + sell AS latest_total, l.created_at AS latest_created_at,
    total AS fullest_total, e.created_at AS fullest_created_at
FROM latest_rows l
JOIN current_bars USING (exchange_name, symbol, minute_kst)
JOIN totals e USING (exchange_name, symbol, minute_kst)
WHERE e.created_at < l.created_at AND total > buy + sell
QUALIFY row_number() OVER (
    PARTITION BY exchange_name, symbol, minute_kst ORDER BY total DESC, e.created_at DESC
) = 1
