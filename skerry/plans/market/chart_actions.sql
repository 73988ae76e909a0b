-- uses: listed_events
SELECT * FROM (
    SELECT symbol, ts, timezone(last(tz ORDER BY fetched_at, response_id), ts)::DATE AS ex_date,
           coalesce(last(dividend ORDER BY fetched_at, response_id) FILTER (dividend IS NOT NULL), 0) AS dividend,
           coalesce(last(split ORDER BY fetched_at, response_id) FILTER (split IS NOT NULL), 0) AS split
    FROM listed_events GROUP BY symbol, ts
)
WHERE dividend <> 0 OR split <> 0
