SELECT symbol, minute_kst,
    max(buy) FILTER (exchange_name = 'binance') AS binance_buy,
    max(sell) FILTER (exchange_name = 'binance') AS binance_sell,
    max(buy) FILTER (exchange_name = 'bitmex') AS bitmex_buy,
    max(sell) FILTER (exchange_name = 'bitmex') AS bitmex_sell,
    max(buy) FILTER (exchange_name = 'bybit') AS bybit_buy,
    max(sell) FILTER (exchange_name = 'bybit') AS bybit_sell,
    count(*)::INTEGER AS exchange_count
FROM current_bars
GROUP BY ALL
