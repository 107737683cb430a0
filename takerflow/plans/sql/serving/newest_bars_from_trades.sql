SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY minute_kst DESC, exchange_name)::INTEGER
        AS row_no,
    exchange_name, minute_kst, taker_buy_volume, taker_sell_volume
FROM archive_bars
WHERE minute_kst BETWEEN '2024-02-26 00:00:00' AND '2024-03-01 00:05:00'
QUALIFY row_no <= 100
