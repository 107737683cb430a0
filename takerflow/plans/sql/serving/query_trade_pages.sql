SELECT request_id,
    (row_number() OVER (
        PARTITION BY request_id
        ORDER BY if(newest_first, -1, 1) * epoch_us(time_utc), if(newest_first, -1, 1) * trade_id
    ) - greatest(start_row, 0))::INTEGER AS row_no,
    trade_id, time_utc,
    if(len(wanted_fields) > 0 AND NOT list_contains(wanted_fields, 'side'), NULL, side) AS side,
    if(len(wanted_fields) > 0 AND NOT list_contains(wanted_fields, 'price'), NULL, price) AS price,
    if(len(wanted_fields) > 0 AND NOT list_contains(wanted_fields, 'qty'), NULL, qty) AS qty
FROM page_requests
JOIN archived t USING (exchange_name, symbol)
WHERE exchange_name = 'bitmex'
    AND time_utc <= requested_at
    AND time_utc BETWEEN coalesce(start_time, time_utc) AND coalesce(end_time, time_utc)
    AND (side_filter IS NULL OR t.side = side_filter)
QUALIFY row_no BETWEEN 1 AND if(page_limit BETWEEN 500 AND 1000, page_limit, 1000)
