-- The rows of the loads that break no rule, as stored rows.
SELECT exchange_name, symbol, minute_kst, taker_buy_volume, taker_sell_volume,
    loaded_at AS created_at
FROM checked_loads
QUALIFY max(violations) OVER (PARTITION BY load_id) = ''
