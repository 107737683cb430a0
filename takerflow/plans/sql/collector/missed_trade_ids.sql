SELECT exchange_name, symbol,
    lag(trade_id) OVER market + 1 AS first_missing_id,
    trade_id - 1 AS last_missing_id,
    trade_id - lag(trade_id) OVER market - 1 AS missing_ids,
    lag(time_utc) OVER market AS time_before,
    time_utc AS time_after
FROM archived
WINDOW market AS (PARTITION BY exchange_name, symbol ORDER BY trade_id)
QUALIFY missing_ids > 0
