SELECT b.run_id, b.exch_id, b.symbol, b.minute_kst, s.minute_kst AS paired_minute_kst,
    s.volume AS paired_sell_volume, t.volume AS true_sell_volume
FROM run_series b
JOIN run_series s USING (run_id, exch_id, symbol, n)
LEFT JOIN run_series t
    ON t.run_id = b.run_id AND t.exch_id = b.exch_id AND t.symbol = b.symbol
    AND t.minute_kst = b.minute_kst AND t.side = 'Sell'
WHERE b.side = 'Buy' AND s.side = 'Sell' AND b.minute_kst != s.minute_kst
