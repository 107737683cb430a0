SELECT exchange_name, symbol, minute_kst,
    buy / nullif(sell, 0) AS minute_ratio,
    count(*) OVER last_hour AS window_bars,
    sum(buy) OVER last_hour AS window_buy,
    sum(sell) OVER last_hour AS window_sell,
    window_buy / nullif(window_sell, 0) AS window_ratio
FROM current_bars
WINDOW last_hour AS (
    PARTITION BY exchange_name, symbol ORDER BY minute_kst RANGE INTERVAL 59 MINUTE PRECEDING
)
