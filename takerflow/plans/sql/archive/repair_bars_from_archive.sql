SELECT exchange_name, symbol, minute_kst, a.taker_buy_volume, a.taker_sell_volume,
    s.taker_buy_volume AS stored_buy, s.taker_sell_volume AS stored_sell,
    CASE
        WHEN created_at IS NULL THEN 'inserted'
        WHEN abs(a.taker_buy_volume - stored_buy) <= 1e-6
            AND abs(a.taker_sell_volume - stored_sell) <= 1e-6 THEN 'confirmed'
        ELSE 'corrected'
    END AS outcome
FROM archive_sums a
LEFT JOIN latest_rows s USING (exchange_name, symbol, minute_kst)
