SELECT run_id, exch_id, symbol, b.minute_kst,
    b.volume AS taker_buy_volume, s.volume AS taker_sell_volume
FROM run_series b
JOIN run_series s USING (run_id, exch_id, symbol, n)
WHERE b.side = 'Buy' AND s.side = 'Sell'
