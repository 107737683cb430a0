SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY time_utc DESC, trade_id DESC)::INTEGER
        AS row_no,
    trade_id, time_utc, side, price, qty
FROM page_requests
JOIN archived USING (exchange_name, symbol)
WHERE exchange_name IN ('binance', 'bybit') AND time_utc <= requested_at
QUALIFY row_no <= if(page_limit BETWEEN 500 AND 1000, page_limit, 1000)
