-- uses: csv_lines
SELECT response_id, line_no, symbol, trade_date IS NOT NULL AS ok, trade_date,
       numbers[2] AS open, numbers[3] AS high, numbers[4] AS low, numbers[5] AS close, numbers[6] AS adj_close,
       CASE WHEN ok AND regexp_full_match(fields[7], '[+-]?\d+') THEN try_cast(fields[7] AS BIGINT) END AS volume,
       CASE WHEN NOT ok THEN line END AS bad_line
FROM csv_lines
