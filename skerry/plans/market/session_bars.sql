-- uses: current_minutes
SELECT symbol, wall::DATE AS trade_date,
       first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
       coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bars,
       first(wall ORDER BY ts) AS first_local, last(wall ORDER BY ts) AS last_local
FROM (SELECT *, timezone(exchange_tz, ts) AS wall FROM current_minutes)
GROUP BY ALL
