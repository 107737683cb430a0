SELECT exch_id, symbol, minute_kst,
    coalesce(sum(qty) FILTER (side = 'Buy'), 0) AS taker_buy_volume,
    coalesce(sum(qty) FILTER (side = 'Sell'), 0) AS taker_sell_volume,
    (make_timestamp(epoch_us(max(polled_at))) + INTERVAL 9 HOUR)::DATE AS changed_on
FROM market_trades
WHERE side IS NOT NULL
GROUP BY ALL
