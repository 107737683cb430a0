SELECT request_id, e.name AS exchange_name,
    count(minute_kst) AS bar_count,
    coalesce(sum(buy), 0) AS taker_buy_volume,
    coalesce(sum(sell), 0) AS taker_sell_volume
FROM requests r
JOIN (VALUES ('binance'), ('bitmex'), ('bybit')) e(name) ON choice IN (e.name, 'all_exchange')
LEFT JOIN current_bars b
    ON b.exchange_name = e.name AND b.symbol = r.symbol AND minute_kst BETWEEN from_kst AND to_kst
GROUP BY request_id, e.name
