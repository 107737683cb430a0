SELECT poll_id, exchange_name,
    CASE exchange_name WHEN 'binance' THEN '01' WHEN 'bitmex' THEN '02' WHEN 'bybit' THEN '03' END
        AS exch_id
FROM payloads
