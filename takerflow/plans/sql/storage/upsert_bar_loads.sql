SELECT * EXCLUDE (was_stored),
    CASE
        WHEN was_stored THEN 'kept'
        WHEN bool_or(was_stored) OVER bar THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT *, true AS was_stored FROM stored UNION ALL SELECT *, false FROM accepted_loads)
WINDOW bar AS (PARTITION BY exchange_name, symbol, minute_kst)
QUALIFY row_number() OVER (
    bar ORDER BY created_at DESC, taker_buy_volume DESC NULLS LAST,
        taker_sell_volume DESC NULLS LAST, was_stored DESC
) = 1
