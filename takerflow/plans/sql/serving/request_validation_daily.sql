SELECT (make_timestamp(epoch_us(requested_at)) + INTERVAL 9 HOUR)::DATE AS day_kst,
    if(exchange_name IN ('binance', 'bitmex', 'bybit', 'all_exchange'), exchange_name, 'refused')
        AS exchange_choice,
    count(*) AS requests,
    count(*) FILTER (row_limit IS NULL) AS default_limits,
    count(*) FILTER (row_limit NOT BETWEEN 10 AND 100) AS reset_limits,
    count(*) FILTER (from_s > to_s) AS reversed_ranges,
    count(DISTINCT symbol) AS symbol_count
FROM api_requests
GROUP BY ALL
