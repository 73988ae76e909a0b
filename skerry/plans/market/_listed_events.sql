-- uses: charts
SELECT response_id, symbol, param, fetched_at, tz, usable,
       to_timestamp((event ->> 'date')::BIGINT) AS ts,
       max(coalesce((event ->> 'amount')::DOUBLE, 0)) FILTER (kind = 'dividend') AS dividend,
       max(coalesce((event ->> 'numerator')::DOUBLE / nullif((event ->> 'denominator')::DOUBLE, 0), 0))
           FILTER (kind = 'split') AS split
FROM (
    SELECT *, 'dividend' AS kind, unnest(json_extract(result, '$.events.dividends.*')) AS event FROM charts
    UNION ALL
    SELECT *, 'split', unnest(json_extract(result, '$.events.splits.*')) FROM charts
)
WHERE error IS NULL
GROUP BY ALL
