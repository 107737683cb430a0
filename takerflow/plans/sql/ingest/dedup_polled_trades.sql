SELECT exch_id, exchange_name, symbol, trade_id, time_kst, side AS taker_side, qty, deliveries,
    polled_at AS first_polled_at
FROM market_trades
LEFT JOIN dim_exch ON exchange_id = try_cast(exch_id AS BIGINT)
