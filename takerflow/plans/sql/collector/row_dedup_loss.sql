SELECT exchange_name, symbol, time_kst::DATE AS day_kst,
    count(*) AS trade_count,
    sum(amount) AS volume,
    count(*) FILTER (lost) AS lost_trades,
    sum(if(lost, amount, 0)) AS lost_volume
FROM (
    SELECT *,
        exchange_name != 'bybit' AND row_number() OVER (
            PARTITION BY exchange_name, symbol, date_trunc('second', time_kst), side, amount
        ) > 1 AS lost
    FROM archived
    WHERE side IN ('Buy', 'Sell')
)
GROUP BY ALL
