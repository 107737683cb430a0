WITH versions AS (
    SELECT *
    FROM marked_rows
    WHERE row_count > 1
    QUALIFY row_number() OVER (
        PARTITION BY exchange_name, symbol, minute_kst, created_at
        ORDER BY taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
    ) = 1
)
SELECT exchange_name, symbol, minute_kst, created_at,
    (row_number() OVER bar)::INTEGER AS version_no,
    taker_buy_volume, taker_sell_volume,
    lead(created_at) OVER bar AS superseded_at
FROM versions
WINDOW bar AS (PARTITION BY exchange_name, symbol, minute_kst ORDER BY created_at)
