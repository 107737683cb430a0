SELECT run_id, poll_no, trade_id, qty_text, qty, NOT usable AS malformed FROM polled
