-- uses: listed_bars, listed_events
WITH half_hours AS (
    SELECT response_id, symbol, fetched_at, tz, hint, to_timestamp(floor(epoch(ts) / 1800) * 1800) AS start,
           first(open ORDER BY ts, position) FILTER (open IS NOT NULL) AS o, max(high) AS h, min(low) AS l,
           last(close ORDER BY ts, position) FILTER (close IS NOT NULL) AS c,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM listed_bars WHERE param = '15m' GROUP BY ALL
), bars AS (
    SELECT response_id, symbol, fetched_at, tz, start AS ts, volume,
           round_even(o * 10 ** hint, 0) / 10 ** hint AS open, round_even(h * 10 ** hint, 0) / 10 ** hint AS high,
           round_even(l * 10 ** hint, 0) / 10 ** hint AS low, round_even(c * 10 ** hint, 0) / 10 ** hint AS close
    FROM half_hours WHERE o + h + l + c IS NOT NULL
)
SELECT symbol, ts, timezone(tz, ts) AS local_ts, open, high, low, close, volume,
       coalesce(dividend, 0) AS dividend, coalesce(split, 0) AS split
FROM bars
FULL JOIN (FROM listed_events WHERE usable AND param = '15m') USING (response_id, symbol, fetched_at, tz, ts)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, response_id DESC) = 1
