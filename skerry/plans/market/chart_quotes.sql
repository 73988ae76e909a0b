-- uses: listed_bars
SELECT response_id, position, symbol, param AS bar_size, ts, timezone(tz, ts) AS local_ts,
       open, high, low, close, adj_close, volume
FROM listed_bars
