SELECT run_id, poll_no, trade_id, side, if(side IN ('Buy', 'Sell'), side, NULL) AS taker_side
FROM polled_trades
