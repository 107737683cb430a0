SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY minute_kst DESC, exchange_name)::INTEGER
        AS row_no,
    exchange_name, symbol, minute_kst, taker_buy_volume, taker_sell_volume
FROM requests
JOIN streamed_sums USING (symbol)
WHERE choice IN (exchange_name, 'all_exchange') AND minute_kst BETWEEN from_kst AND to_kst
QUALIFY row_no <= row_limit
