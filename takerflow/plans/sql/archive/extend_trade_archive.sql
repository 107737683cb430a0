SELECT DISTINCT exchange_name, symbol, trade_id, time_utc, side, price, qty,
    NULL::BIGINT AS first_poll_id
FROM trades
UNION ALL
SELECT exchange_name, symbol, trade_id,
    if(
        exchange_name = 'binance',
        epoch_ms(try_cast(time_text AS BIGINT)),
        date_trunc('millisecond', try_cast(rtrim(time_text, 'Z') AS TIMESTAMP))
    ) AT TIME ZONE 'UTC',
    side, price, qty, poll_id
FROM decoded
ANTI JOIN trades USING (exchange_name, symbol, trade_id)
WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exchange_name, symbol, trade_id ORDER BY poll_id, record_no
) = 1
