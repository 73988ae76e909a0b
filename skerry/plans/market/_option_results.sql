SELECT response_id, symbol, param, fetched_at, result,
       [e FOR e IN coalesce((result -> 'expirationDates')::BIGINT[], []) IF e IS NOT NULL] AS epochs
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body -> '$.optionChain.result[0]' END AS result
    FROM api_responses WHERE endpoint = 'options'
)
WHERE result IS NOT NULL
