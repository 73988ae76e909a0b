-- uses: request_ranges, typed_symbols, current_minutes
WITH windows AS (
    SELECT symbol, bar_start, timezone(first(exchange_tz ORDER BY ts), bar_start) AS local_start,
           first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close, coalesce(sum(volume), 0)::BIGINT AS volume
    FROM (SELECT *, to_timestamp(floor(epoch(ts) / 900) * 900) AS bar_start FROM current_minutes)
    GROUP BY symbol, bar_start
), bars AS (
    SELECT * FROM windows WHERE open + high + low + close IS NOT NULL
), times AS (
    SELECT DISTINCT request_id, bar_start
    FROM request_ranges JOIN typed_symbols USING (request_id) JOIN bars USING (symbol)
    WHERE timezone('UTC', bar_start)::DATE BETWEEN first_day AND last_day
)
SELECT request_id, symbol, bar_start, local_start, open, high, low, close, volume
FROM times JOIN typed_symbols USING (request_id) LEFT JOIN bars USING (symbol, bar_start)
