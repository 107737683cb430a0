SELECT request_id,
    coalesce(row_no, 0) AS row_no,
    if(r.choice IN ('binance', 'bitmex', 'bybit', 'all_exchange'), NULL, 'Nothing to Return')
        AS message,
    exchange_name,
    strftime(minute_kst, '%Y-%m-%d %H:%M:%S.%f') AS minute_text,
    if(isfinite(taker_buy_volume), taker_buy_volume, NULL) AS taker_buy_volume,
    if(isfinite(taker_sell_volume), taker_sell_volume, NULL) AS taker_sell_volume,
    strftime(make_timestamp(epoch_us(created_at)) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S.%f')
        AS created_text
FROM requests r
LEFT JOIN answers USING (request_id)
