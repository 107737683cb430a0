SELECT exchange_name,
    date_trunc('hour', make_timestamp(epoch_us(polled_at)) + INTERVAL 9 HOUR) AS hour_kst,
    count(*) AS polls,
    count(*) FILTER (size IS NULL) AS failed_polls,
    count(*) FILTER (size = 0) AS empty_polls,
    coalesce(sum(size), 0)::BIGINT AS records,
    coalesce(max(size), 0)::INTEGER AS largest_page
FROM (
    SELECT DISTINCT poll_id, exchange_name, polled_at,
        if(body_reason IS NULL, json_array_length(page), NULL) AS size
    FROM bodies
    WHERE exchange_name IN ('binance', 'bitmex', 'bybit')
)
GROUP BY ALL
