-- uses: charts
SELECT symbol, reason, count(*) AS failures, max(fetched_at) AS last_failed_at,
       last(CASE WHEN reason = 'error' THEN error ->> 'description' END ORDER BY fetched_at, response_id) AS message,
       bool_or(age = 1) AS still_failing
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) AS age,
           CASE WHEN body IS NULL THEN 'no_body' WHEN contains(body, 'Will be right back') THEN 'outage'
                WHEN NOT is_object THEN 'malformed' WHEN error IS NOT NULL THEN 'error'
                WHEN NOT usable THEN 'no_data' END AS reason
    FROM charts
)
WHERE reason IS NOT NULL
GROUP BY symbol, reason
