SELECT exchange_name, symbol, trade_id, time_utc,
    make_timestamp(epoch_us(time_utc)) + INTERVAL 9 HOUR AS time_kst
FROM trades
