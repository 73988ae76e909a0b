SELECT request_id, requested_at, symbol, min(place) AS place
FROM (
    SELECT request_id, requested_at, unnest(pieces) AS symbol, unnest(range(len(pieces))) AS place
    FROM (SELECT *, regexp_split_to_array(upper(tickers), '[, \t\n\r\f\v]') AS pieces FROM download_requests)
)
WHERE symbol <> ''
GROUP BY ALL
