-- uses: typed_symbols
SELECT symbol, count(*) AS requests, min(requested_at) AS first_requested_at,
       row_number() OVER (ORDER BY min((requested_at, request_id, place))) - 1 AS first_seen,
       symbol IN (SELECT symbol FROM daily_bars) AS has_bars
FROM typed_symbols
GROUP BY symbol
