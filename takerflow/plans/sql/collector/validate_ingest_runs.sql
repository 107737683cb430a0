SELECT run_id,
    CASE
        WHEN coalesce(exchange_name, '') NOT IN ('binance', 'bitmex', 'bybit') THEN 'bad_exchange'
        WHEN coalesce(n_polls, 0) < 1 THEN 'bad_poll_count'
        WHEN landed = 0 THEN 'not_started'
        WHEN landed < n_polls THEN 'stopped_early'
        ELSE 'complete'
    END AS status,
    if(regexp_full_match(page_limit, '0*([5-9]\d\d|1000)'), try_cast(page_limit AS INTEGER), NULL)
        AS accepted_limit,
    landed AS landed_polls,
    if(status IN ('not_started', 'stopped_early'), n_polls - landed, 0) AS polls_left
FROM (
    SELECT *, (SELECT count(DISTINCT poll_id) FROM payloads p WHERE p.run_id = r.run_id) AS landed
    FROM ingest_runs r
)
