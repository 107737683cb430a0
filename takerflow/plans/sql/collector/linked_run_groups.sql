WITH RECURSIVE
holders AS (SELECT DISTINCT run_id, exch_id, symbol, trade_id FROM polled_trades),
links AS (
    SELECT DISTINCT a.run_id, b.run_id AS other
    FROM holders a JOIN holders b USING (exch_id, symbol, trade_id)
),
reached AS (
    SELECT DISTINCT run_id, run_id AS other FROM polled_trades
    UNION
    SELECT r.run_id, l.other FROM reached r JOIN links l ON l.run_id = r.other
)
SELECT r.run_id, min(other) AS group_id, count(*) AS group_runs,
    min(opens) AS first_time_kst, max(closes) AS last_time_kst
FROM reached r
JOIN (
    SELECT run_id AS other, min(time_kst) AS opens, max(time_kst) AS closes
    FROM polled_trades
    GROUP BY ALL
) USING (other)
GROUP BY ALL
