-- Staged rows with their minute and the rules that they break.
SELECT *,
    if(
        regexp_full_match(minute_text, '\d{4}-\d\d-\d\d \d\d:\d\d:00'),
        try_strptime(minute_text, '%Y-%m-%d %H:%M:%S'),
        NULL
    ) AS minute_kst,
    concat_ws(
        ',',
        if(exchange_name IS NULL, 'null_exchange', NULL),
        if(
            exchange_name IS NOT NULL
                AND NOT EXISTS (FROM dim_exch d WHERE d.exchange_name = l.exchange_name),
            'unknown_exchange',
            NULL
        ),
        if(minute_text IS NULL, 'null_minute', NULL),
        if(minute_text IS NOT NULL AND minute_kst IS NULL, 'bad_minute', NULL),
        if(loaded_at IS NULL, 'null_load_time', NULL)
    ) AS violations
FROM bar_loads l
