-- Volume and trades per market, traded minute and side.
SELECT exchange_name, symbol, minute_kst,
    sum(if(side = 'Buy', amount, 0)) AS taker_buy_volume,
    sum(if(side = 'Sell', amount, 0)) AS taker_sell_volume,
    count(*) FILTER (side = 'Buy') AS buy_count,
    count(*) FILTER (side = 'Sell') AS sell_count
FROM archived
WHERE side IN ('Buy', 'Sell')
GROUP BY ALL
