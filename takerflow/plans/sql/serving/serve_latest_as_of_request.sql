WITH visible AS (
    SELECT *
    FROM requests
    JOIN stored USING (symbol)
    WHERE choice IN (exchange_name, 'all_exchange')
        AND minute_kst BETWEEN from_kst AND to_kst
        AND created_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, exchange_name, minute_kst
        ORDER BY created_at DESC,
            taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
    ) = 1
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY minute_kst DESC, exchange_name)::INTEGER
        AS row_no,
    exchange_name, symbol, minute_kst, taker_buy_volume, taker_sell_volume, created_at
FROM visible
QUALIFY row_no <= row_limit
