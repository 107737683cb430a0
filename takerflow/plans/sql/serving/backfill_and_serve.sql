SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY minute_kst DESC, exchange_name)::INTEGER
        AS row_no,
    exchange_name, symbol, minute_kst, taker_buy_volume, taker_sell_volume, rebuilt
FROM requests
JOIN (
    SELECT *, true AS rebuilt FROM archive_bars
    UNION ALL BY NAME
    SELECT *, false AS rebuilt
    FROM latest_rows
    ANTI JOIN archive_bars USING (exchange_name, symbol, minute_kst)
) USING (symbol)
WHERE exchange_name IN ('binance', 'bitmex', 'bybit')
    AND choice IN (exchange_name, 'all_exchange')
    AND minute_kst BETWEEN from_kst AND to_kst
QUALIFY row_no <= row_limit
