-- uses: charts
SELECT response_id, symbol, param, fetched_at, tz, hint,
       unnest(range(len(times)))::INT AS position, to_timestamp(unnest(times)) AS ts,
       unnest(opens) AS open, unnest(highs) AS high, unnest(lows) AS low, unnest(closes) AS close,
       unnest(adjusted) AS adj_close, unnest(volumes) AS volume
FROM charts
WHERE usable
