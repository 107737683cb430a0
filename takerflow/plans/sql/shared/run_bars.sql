-- Each run's two series joined by minute, with the time of the run's last poll.
SELECT run_id, exch_id,
    CASE exch_id WHEN '01' THEN 'binance' WHEN '02' THEN 'bitmex' WHEN '03' THEN 'bybit' END
        AS exchange_name,
    symbol, minute_kst, b.volume AS taker_buy_volume, s.volume AS taker_sell_volume, created_at
FROM run_series b
JOIN run_series s USING (run_id, exch_id, symbol, minute_kst)
JOIN (SELECT run_id, max(polled_at) AS created_at FROM polled_trades GROUP BY ALL) USING (run_id)
WHERE b.side = 'Buy' AND s.side = 'Sell'
