SELECT run_id, poll_no, trade_id, exch_id, exchange_name
FROM polled_trades
LEFT JOIN dim_exch ON exchange_id = try_cast(exch_id AS BIGINT)
