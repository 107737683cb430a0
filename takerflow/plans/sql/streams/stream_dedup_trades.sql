SELECT exch_id, symbol, trade_id, time_kst, side AS taker_side, qty
FROM polled
WHERE usable
GROUP BY exch_id, symbol, trade_id, time_kst, side, qty, look
