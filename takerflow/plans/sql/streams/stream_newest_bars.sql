SELECT exchange_name, symbol,
    row_number() OVER (PARTITION BY exchange_name, symbol ORDER BY minute_kst DESC)::INTEGER
        AS row_no,
    minute_kst, taker_buy_volume, taker_sell_volume, created_at
FROM latest_rows
QUALIFY row_no <= 100
