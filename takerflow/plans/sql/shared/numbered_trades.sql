-- Each archived trade with its place in its market, from the newest.
SELECT exchange_name, symbol, trade_id,
    row_number() OVER (PARTITION BY exchange_name, symbol ORDER BY time_utc DESC, trade_id DESC)
        AS row_no,
    time_utc, side, price, qty
FROM archived
