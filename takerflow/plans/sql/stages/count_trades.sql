SELECT run_id, p.poll_no, count(DISTINCT (exch_id, symbol, trade_id, look)) AS total_trades
FROM (SELECT DISTINCT run_id, poll_no FROM polled) p
JOIN polled earlier USING (run_id)
WHERE earlier.poll_no <= p.poll_no
GROUP BY ALL
