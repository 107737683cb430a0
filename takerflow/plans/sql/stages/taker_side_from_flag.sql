SELECT run_id, poll_no, trade_id, is_buyer_maker,
    CASE is_buyer_maker WHEN false THEN 'Buy' WHEN true THEN 'Sell' END AS taker_side
FROM polled_trades
