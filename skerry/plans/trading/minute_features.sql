-- uses: current_minutes
WITH filled AS (
    SELECT symbol, ts, nullif((close - open) / open, 'NaN'::DOUBLE) AS bar_return,
           last_value(open IGNORE NULLS) OVER w AS o, last_value(close IGNORE NULLS) OVER w AS c,
           last_value(high IGNORE NULLS) OVER w AS h, last_value(low IGNORE NULLS) OVER w AS l,
           last_value(volume IGNORE NULLS) OVER w AS v
    FROM current_minutes WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, o / lag(o) OVER w - 1 AS open_pct, c / lag(c) OVER w - 1 AS close_pct,
       h / lag(h) OVER w - 1 AS high_pct, l / lag(l) OVER w - 1 AS low_pct, v / lag(v) OVER w - 1 AS volume_pct,
       bar_return, coalesce(lead(bar_return) OVER w > 0, false)::DOUBLE AS target
FROM filled
WINDOW w AS (PARTITION BY symbol ORDER BY ts)
QUALIFY NOT (isnan(open_pct) OR isnan(close_pct) OR isnan(high_pct) OR isnan(low_pct) OR isnan(volume_pct))
