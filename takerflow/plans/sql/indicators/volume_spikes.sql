SELECT exchange_name, symbol, minute_kst,
    buy + sell AS volume,
    count(*) OVER hour_before AS baseline_bars,
    avg(buy + sell) OVER hour_before AS baseline_mean
FROM current_bars
WINDOW hour_before AS (
    PARTITION BY exchange_name, symbol ORDER BY minute_kst
    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY baseline_bars >= 15 AND baseline_mean > 0 AND volume > 5 * baseline_mean
