SELECT poll_id, 0 AS record_no, exchange_name, symbol, body_reason AS reason
FROM bodies
WHERE body_reason IS NOT NULL
UNION
SELECT poll_id, record_no, exchange_name, symbol, reason FROM records WHERE reason IS NOT NULL
