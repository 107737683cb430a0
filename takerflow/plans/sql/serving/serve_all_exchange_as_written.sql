SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY minute_kst DESC, exchange_name, created_at DESC,
            taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
    )::INTEGER AS row_no,
    exchange_name, symbol, minute_kst, taker_buy_volume, taker_sell_volume, created_at
FROM requests
JOIN (SELECT DISTINCT * FROM stored) USING (symbol)
WHERE choice = 'all_exchange'
    AND (exchange_name != 'bybit' OR minute_kst BETWEEN from_kst AND to_kst)
QUALIFY row_no <= row_limit
