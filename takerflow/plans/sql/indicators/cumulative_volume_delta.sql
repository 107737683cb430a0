SELECT exchange_name, symbol, minute_kst,
    buy - sell AS net_volume,
    sum(buy - sell) OVER (PARTITION BY exchange_name, symbol ORDER BY minute_kst) AS cumulative_net,
    sum(buy - sell) OVER (PARTITION BY exchange_name, symbol, minute_kst::DATE ORDER BY minute_kst)
        AS day_net
FROM current_bars
