-- The latest rows, with 0 for unknown volumes.
SELECT exchange_name, symbol, minute_kst,
    if(NOT isnan(taker_buy_volume), taker_buy_volume, 0) AS buy,
    if(NOT isnan(taker_sell_volume), taker_sell_volume, 0) AS sell
FROM latest_rows
