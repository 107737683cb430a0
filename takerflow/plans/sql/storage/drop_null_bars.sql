SELECT * FROM stored WHERE NOT isnan(taker_buy_volume) AND NOT isnan(taker_sell_volume)
