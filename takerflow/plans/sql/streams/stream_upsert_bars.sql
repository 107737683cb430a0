SELECT *
FROM latest_rows
JOIN (
    SELECT exchange_name, symbol, minute_kst, min(created_at) AS first_created_at
    FROM stored
    GROUP BY ALL
) USING (exchange_name, symbol, minute_kst)
