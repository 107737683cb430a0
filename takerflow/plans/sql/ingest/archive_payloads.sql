SELECT DISTINCT poll_id, run_id, exchange_name, symbol, polled_at,
    strlen(payload) AS byte_count, sha256(payload) AS body_sha256
FROM payloads
