WITH busy AS (SELECT * FROM archive_sums WHERE buy_count + sell_count >= 5)
SELECT symbol, minute_kst,
    b.exchange_name AS buying_exchange,
    s.exchange_name AS selling_exchange,
    b.taker_buy_volume - b.taker_sell_volume AS buying_net,
    s.taker_buy_volume - s.taker_sell_volume AS selling_net
FROM busy b
JOIN busy s USING (symbol, minute_kst)
WHERE b.taker_buy_volume > 2 * b.taker_sell_volume AND s.taker_sell_volume > 2 * s.taker_buy_volume
