SELECT exchange_name, symbol,
    strftime(minute_kst, '%Y-%m-%d %H:%M:%S') AS minute_text,
    strftime(make_timestamp(epoch_us(created_at)) + INTERVAL 9 HOUR, '%Y-%m-%d %H:%M:%S.%f')
        AS created_text
FROM stored
