-- The latest row of each minute.
SELECT *
FROM stored
QUALIFY row_number() OVER (
    PARTITION BY exchange_name, symbol, minute_kst
    ORDER BY created_at DESC, taker_buy_volume DESC NULLS LAST, taker_sell_volume DESC NULLS LAST
) = 1
