SELECT symbol, minute_kst,
    sum(if(side = 'Buy', usd, 0)) AS taker_buy_usd,
    sum(if(side = 'Sell', usd, 0)) AS taker_sell_usd,
    count(DISTINCT exchange_name)::INTEGER AS exchange_count
FROM valued
GROUP BY ALL
