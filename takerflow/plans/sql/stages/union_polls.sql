SELECT run_id, exch_id, symbol, trade_id, time_kst, side, qty, poll_id, price FROM decoded
UNION ALL BY NAME
SELECT run_id, exch_id, symbol, trade_id, time_kst, side, qty, poll_no FROM polled WHERE usable
