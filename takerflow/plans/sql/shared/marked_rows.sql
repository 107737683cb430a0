-- Stored rows, with their minute's number of rows and whether a later load superseded them.
SELECT *, count(*) OVER bar AS row_count, created_at < max(created_at) OVER bar AS stale
FROM stored
WINDOW bar AS (PARTITION BY exchange_name, symbol, minute_kst)
