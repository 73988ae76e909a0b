-- uses: complete_days
WITH calendar AS (
    SELECT list(trade_date) AS dates FROM complete_days GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
)
SELECT symbol, trade_date, open, high, low, close, adj_close, volume
FROM (SELECT symbol, unnest((SELECT dates FROM calendar)) AS trade_date FROM (SELECT DISTINCT symbol FROM daily_bars))
LEFT JOIN complete_days USING (symbol, trade_date)
