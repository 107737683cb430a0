-- Requests for bars, with their range on the KST clock and the limit that applies.
SELECT request_id, requested_at, exchange_name AS choice, symbol,
    make_timestamp(from_s * 1000000) + INTERVAL 9 HOUR AS from_kst,
    make_timestamp(to_s * 1000000) + INTERVAL 9 HOUR AS to_kst,
    if(row_limit BETWEEN 10 AND 100, row_limit, 10) AS row_limit
FROM api_requests
