-- uses: listed_bars, listed_events
WITH last_listed AS (
    SELECT * FROM listed_bars WHERE param = '1d'
    QUALIFY row_number() OVER (PARTITION BY response_id, ts ORDER BY position DESC) = 1
), bars AS (
    SELECT response_id, symbol, fetched_at, tz, ts,
           round_even(open / (close / adj_close) * 10 ** hint, 0) / 10 ** hint AS open,
           round_even(high / (close / adj_close) * 10 ** hint, 0) / 10 ** hint AS high,
           round_even(low / (close / adj_close) * 10 ** hint, 0) / 10 ** hint AS low,
           round_even(adj_close * 10 ** hint, 0) / 10 ** hint AS close,
           coalesce(volume, 0) AS volume
    FROM last_listed
    WHERE open + high + low IS NOT NULL AND close <> 0 AND adj_close <> 0
)
SELECT symbol, ts, timezone(tz, ts)::DATE AS trade_date, open, high, low, close, volume,
       coalesce(dividend, 0) AS dividend, coalesce(split, 0) AS split
FROM bars
FULL JOIN (FROM listed_events WHERE usable AND param = '1d') USING (response_id, symbol, fetched_at, tz, ts)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, response_id DESC) = 1
