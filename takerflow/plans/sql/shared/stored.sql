-- Every row of the three bar tables.
SELECT * FROM binance_taker_volume
UNION ALL SELECT * FROM bitmex_taker_volume
UNION ALL SELECT * FROM bybit_taker_volume
