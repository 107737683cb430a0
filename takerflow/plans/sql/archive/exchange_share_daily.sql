SELECT symbol, time_kst::DATE AS day_kst, exchange_name,
    sum(usd) AS usd_volume,
    sum(if(side = 'Buy', usd, 0)) / sum(usd) AS buy_share,
    sum(usd) / sum(sum(usd)) OVER (PARTITION BY symbol, day_kst) AS exchange_share
FROM valued
GROUP BY symbol, day_kst, exchange_name
