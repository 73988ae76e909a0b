-- Each chart response with its lists, and whether they are all there and equally long.
SELECT *,
       coalesce(is_object AND error IS NULL AND len(opens) = len(times) AND len(highs) = len(times)
                AND len(lows) = len(times) AND len(closes) = len(times)
                AND len(volumes) = len(times) AND len(adjusted) = len(times), false) AS usable
FROM (
    SELECT response_id, symbol, param, fetched_at, body, result,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           doc ->> '$.chart.error' AS error,
           result ->> '$.meta.exchangeTimezoneName' AS tz,
           (result ->> '$.meta.priceHint')::INT AS hint,
           (result -> '$.timestamp')::BIGINT[] AS times,
           (result -> '$.indicators.quote[0].open')::DOUBLE[] AS opens,
           (result -> '$.indicators.quote[0].high')::DOUBLE[] AS highs,
           (result -> '$.indicators.quote[0].low')::DOUBLE[] AS lows,
           (result -> '$.indicators.quote[0].close')::DOUBLE[] AS closes,
           (result -> '$.indicators.quote[0].volume')::BIGINT[] AS volumes,
           coalesce((result -> '$.indicators.adjclose[0].adjclose')::DOUBLE[], closes) AS adjusted
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
               doc -> '$.chart.result[0]' AS result
        FROM (SELECT DISTINCT * FROM api_responses WHERE endpoint = 'chart')
    )
)
