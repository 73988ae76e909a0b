-- uses: current_minutes
SELECT symbol, size || 'm' AS bar_size, to_timestamp(floor(epoch(ts) / (60 * size)) * 60 * size) AS bar_start,
       first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
       coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS bars
FROM (SELECT *, unnest([2, 5, 15, 30, 60, 90]) AS size FROM current_minutes)
GROUP BY ALL
