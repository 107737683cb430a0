-- Each delivered response with its array of trades, or the reason that it has none.
SELECT *,
    CASE
        WHEN exchange_name NOT IN ('binance', 'bitmex', 'bybit') THEN 'unknown_exchange'
        WHEN coalesce(payload, '') = '' THEN 'no_body'
        WHEN NOT json_valid(payload) THEN 'not_json'
        WHEN json_type(page) IS DISTINCT FROM 'ARRAY' THEN 'no_trade_array'
    END AS body_reason
FROM (
    SELECT *,
        json_extract(
            if(json_valid(payload), payload, NULL), if(exchange_name = 'bybit', '$.result', '$')
        ) AS page
    FROM payloads
)
