SELECT DISTINCT poll_id, record_no, time_text, time_utc
FROM records
WHERE exchange_name = 'binance'
