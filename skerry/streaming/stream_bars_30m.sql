-- uses: timely_minutes
SELECT symbol, to_timestamp(floor(epoch(ts) / 1800) * 1800) AS bar_start,
       first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
       coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bars
FROM timely_minutes
GROUP BY ALL
