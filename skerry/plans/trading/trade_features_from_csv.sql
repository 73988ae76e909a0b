-- uses: csv_lines
WITH chosen AS (
    SELECT last(response_id ORDER BY fetched_at, response_id) AS response_id FROM csv_downloads GROUP BY symbol
), filled AS (
    SELECT symbol, line_no, trade_date, (numbers[5] - numbers[2]) / numbers[2] AS gain,
           last_value(numbers[2] IGNORE NULLS) OVER w AS o, last_value(numbers[5] IGNORE NULLS) OVER w AS c,
           last_value(numbers[3] IGNORE NULLS) OVER w AS h, last_value(numbers[4] IGNORE NULLS) OVER w AS l,
           last_value(numbers[7] IGNORE NULLS) OVER w AS v
    FROM csv_lines JOIN chosen USING (response_id) WHERE trade_date IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY line_no)
)
SELECT symbol, line_no, trade_date, o / lag(o) OVER w - 1 AS open_pct, c / lag(c) OVER w - 1 AS close_pct,
       h / lag(h) OVER w - 1 AS high_pct, l / lag(l) OVER w - 1 AS low_pct, v / lag(v) OVER w - 1 AS volume_pct,
       coalesce(lead(gain > 0 AND NOT isnan(gain)) OVER w, false)::DOUBLE AS target
FROM filled
WINDOW w AS (PARTITION BY symbol ORDER BY line_no)
QUALIFY NOT (isnan(open_pct) OR isnan(close_pct) OR isnan(high_pct) OR isnan(low_pct) OR isnan(volume_pct))
