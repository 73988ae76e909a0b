-- uses: current_days, action_days
WITH bars AS (
    SELECT symbol, bar_size, date_trunc(unit, trade_date)::DATE AS period_start,
           first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY trade_date) FILTER (close IS NOT NULL) AS close,
           last(adj_close ORDER BY trade_date) FILTER (adj_close IS NOT NULL) AS adj_close,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM (SELECT *, unnest(['1wk', '1mo', '3mo']) AS bar_size, unnest(['week', 'month', 'quarter']) AS unit FROM current_days)
    GROUP BY ALL
), actions AS (
    SELECT symbol, bar_size, date_trunc(unit, trade_date)::DATE AS period_start,
           max(dividend) AS dividend, max(split) AS split
    FROM (SELECT *, unnest(['1wk', '1mo', '3mo']) AS bar_size, unnest(['week', 'month', 'quarter']) AS unit FROM action_days)
    GROUP BY ALL
)
SELECT bars.*, coalesce(dividend, 0) AS dividend, coalesce(split, 0) AS split
FROM bars LEFT JOIN actions USING (symbol, bar_size, period_start)
