SELECT *
FROM (
    SELECT * FROM stored
    UNION ALL SELECT * EXCLUDE (run_id, exch_id) FROM run_bars WHERE exchange_name IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY exchange_name, symbol, minute_kst
    ORDER BY created_at DESC, taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
) = 1
