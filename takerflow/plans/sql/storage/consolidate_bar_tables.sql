SELECT
    (SELECT min(exchange_id) FROM dim_exch d WHERE d.exchange_name = s.exchange_name) AS exchange_id,
    symbol, minute_kst::DATE AS day_kst, minute_kst, taker_buy_volume, taker_sell_volume, created_at
FROM (SELECT DISTINCT * FROM stored) s
