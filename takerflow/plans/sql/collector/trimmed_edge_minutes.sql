SELECT run_id, exch_id, symbol, minute_kst, taker_buy_volume, taker_sell_volume,
    CASE WHEN opens IS NULL THEN 'no_bars' WHEN minute_kst < opens THEN 'leading' ELSE 'trailing' END
        AS reason
FROM run_sums
ANTI JOIN run_bars USING (run_id, exch_id, symbol, minute_kst)
LEFT JOIN (
    SELECT run_id, exch_id, symbol, min(minute_kst) AS opens FROM run_bars GROUP BY ALL
) USING (run_id, exch_id, symbol)
