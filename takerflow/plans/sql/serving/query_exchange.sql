SELECT *
FROM stored
WHERE exchange_name = 'binance'
ORDER BY minute_kst DESC, symbol, created_at DESC,
    taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
LIMIT 10
