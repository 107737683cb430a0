-- Taker trades with a positive, finite quantity.
SELECT * FROM archived WHERE side IN ('Buy', 'Sell') AND qty > 0 AND isfinite(qty)
