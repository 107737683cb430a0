-- Each archived trade once, with its KST time and with 0 as the amount of an unknown quantity.
SELECT *,
    make_timestamp(epoch_us(time_utc)) + INTERVAL 9 HOUR AS time_kst,
    date_trunc('minute', time_kst) AS minute_kst,
    if(NOT isnan(qty), qty, 0) AS amount
FROM (SELECT DISTINCT * FROM trades)
