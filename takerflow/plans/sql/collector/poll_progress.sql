SELECT run_id, poll_no,
    count(*) AS delivered_rows,
    count(DISTINCT (exch_id, symbol, trade_id, look)) FILTER (poll_no = first_poll) AS new_trades,
    (sum(new_trades) OVER run)::BIGINT AS total_trades,
    min(poll_no) OVER run < poll_no AND bool_and(poll_no = first_poll) AS no_overlap
FROM (
    SELECT *, min(poll_no) OVER (PARTITION BY run_id, exch_id, symbol, trade_id, look) AS first_poll
    FROM polled
)
GROUP BY run_id, poll_no
WINDOW run AS (PARTITION BY run_id ORDER BY poll_no)
