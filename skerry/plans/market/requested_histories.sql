-- uses: request_ranges, typed_symbols, adjusted_days
WITH days AS (
    SELECT DISTINCT request_id, trade_date
    FROM request_ranges JOIN typed_symbols USING (request_id) JOIN adjusted_days USING (symbol)
    WHERE trade_date BETWEEN first_day AND last_day
)
SELECT request_id, symbol, trade_date, open, high, low, close, volume, dividend, split
FROM days JOIN typed_symbols USING (request_id) LEFT JOIN adjusted_days USING (symbol, trade_date)
