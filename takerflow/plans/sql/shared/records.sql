-- Each element of each delivered response, with the reason if it is rejected.
SELECT poll_id, record_no, run_id, exchange_name, symbol,
    CASE exchange_name WHEN 'binance' THEN '01' WHEN 'bitmex' THEN '02' ELSE '03' END AS exch_id,
    try_cast(element ->> 'id' AS BIGINT) AS trade_id,
    element ->> if(exchange_name = 'bitmex', 'timestamp', 'time') AS time_text,
    date_trunc('second', CASE
        WHEN exchange_name = 'binance' AND regexp_full_match(time_text, '-?\d+')
            THEN epoch_ms(try_cast(time_text AS BIGINT))
        WHEN exchange_name != 'binance'
            AND regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z')
            THEN try_cast(rtrim(time_text, 'Z') AS TIMESTAMP)
    END) AS utc_clock,
    to_timestamp(epoch(utc_clock)) AS time_utc,
    utc_clock + INTERVAL 9 HOUR AS time_kst,
    CASE
        WHEN exchange_name = 'binance'
            THEN CASE element ->> 'isBuyerMaker' WHEN 'false' THEN 'Buy' WHEN 'true' THEN 'Sell' END
        WHEN (element ->> 'side') IN ('Buy', 'Sell') THEN element ->> 'side'
    END AS side,
    nullif(try_cast(element ->> 'price' AS DOUBLE), 'NaN') AS price,
    element ->> if(exchange_name = 'bitmex', 'size', 'qty') AS qty_text,
    nullif(try_cast(qty_text AS DOUBLE), 'NaN') AS qty,
    if(exchange_name = 'binance', element ->> 'quoteQty', NULL) AS quote_text,
    nullif(try_cast(quote_text AS DOUBLE), 'NaN') AS quote_qty,
    CASE
        WHEN utc_clock IS NULL THEN 'bad_time'
        WHEN NOT regexp_full_match(qty_text, ' *(NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *')
            THEN 'bad_quantity'
    END AS reason
FROM (
    SELECT poll_id, run_id, exchange_name, symbol,
        unnest(json_extract(page, '$[*]')) AS element,
        generate_subscripts(json_extract(page, '$[*]'), 1)::INTEGER AS record_no
    FROM bodies
    WHERE body_reason IS NULL
)
