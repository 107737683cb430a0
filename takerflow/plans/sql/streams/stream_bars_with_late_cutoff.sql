SELECT exch_id, symbol, minute_kst,
    coalesce(sum(qty) FILTER (side = 'Buy' AND NOT late), 0) AS taker_buy_volume,
    coalesce(sum(qty) FILTER (side = 'Sell' AND NOT late), 0) AS taker_sell_volume,
    count(*) FILTER (late) AS late_trades,
    coalesce(sum(qty) FILTER (late), 0) AS late_volume
FROM (
    SELECT exch_id, symbol, minute_kst, side, qty,
        bool_and(epoch_us(polled_at) - epoch_us(time_kst - INTERVAL 9 HOUR) > 600000000) AS late
    FROM polled
    WHERE usable AND side IS NOT NULL
    GROUP BY exch_id, symbol, trade_id, time_kst, minute_kst, side, qty, look
)
GROUP BY ALL
