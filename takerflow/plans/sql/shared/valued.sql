-- Taker trades with their value in dollars.
SELECT *, if(exchange_name = 'binance', price * qty, qty) AS usd
FROM archived
WHERE side IN ('Buy', 'Sell') AND usd > 0 AND isfinite(usd)
