WITH ranked AS (
    SELECT date_trunc('hour', time_kst) AS hour_kst,
        row_number() OVER (PARTITION BY hour_kst ORDER BY sum(usd) DESC, symbol)::INTEGER AS rank_no,
        symbol,
        sum(if(side = 'Buy', usd, 0)) AS taker_buy_usd,
        sum(if(side = 'Sell', usd, 0)) AS taker_sell_usd
    FROM valued
    GROUP BY hour_kst, symbol
)
SELECT r.*, p.rank_no AS previous_rank_no
FROM ranked r
LEFT JOIN ranked p ON p.symbol = r.symbol AND p.hour_kst = r.hour_kst - INTERVAL 1 HOUR
WHERE r.rank_no <= 10
