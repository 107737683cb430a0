SELECT * FROM binance_taker_volume
