SELECT DISTINCT *
FROM stored
ORDER BY minute_kst DESC, exchange_name, symbol, created_at DESC,
    taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
LIMIT 10
