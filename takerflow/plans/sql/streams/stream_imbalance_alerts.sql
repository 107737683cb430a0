SELECT exchange_name, symbol, start_kst,
    if(buy > sell, 'Buy', 'Sell') AS leading_side,
    trade_count, buy AS taker_buy_volume, sell AS taker_sell_volume
FROM (
    SELECT exchange_name, symbol, minute_kst - to_minutes(back) AS start_kst,
        sum(buy_count + sell_count)::BIGINT AS trade_count,
        sum(taker_buy_volume) AS buy,
        sum(taker_sell_volume) AS sell
    FROM (SELECT *, unnest(range(5)) AS back FROM archive_sums)
    GROUP BY ALL
)
WHERE trade_count >= 20 AND greatest(buy, sell) > 0 AND greatest(buy, sell) >= 4 * least(buy, sell)
