SELECT exchange_name, symbol, minute_kst,
    count(*) AS row_count,
    count(DISTINCT created_at) AS version_count,
    min(created_at) AS first_created_at,
    max(created_at) AS latest_created_at
FROM stored
GROUP BY ALL
HAVING count(*) > 1
