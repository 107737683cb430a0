SELECT *
FROM latest_rows
JOIN (
    SELECT exchange_name, symbol, minute_kst, count(*) - 1 AS removed_rows FROM stored GROUP BY ALL
) USING (exchange_name, symbol, minute_kst)
