SELECT exchange_name, symbol, width_minutes,
    time_bucket(to_minutes(width_minutes), minute_kst) AS start_kst,
    sum(buy) AS taker_buy_volume, sum(sell) AS taker_sell_volume, count(*) AS bar_count
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM current_bars)
GROUP BY ALL
