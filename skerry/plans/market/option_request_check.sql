-- uses: option_results
SELECT response_id, symbol, param AS requested, outcome,
       CASE outcome WHEN 'nearest' THEN available[1] WHEN 'found' THEN try_cast(param AS DATE) END AS expiry,
       available,
       CASE WHEN outcome <> 'unknown' THEN len(json_extract(result, '$.options[0].calls[*]'))::INT END AS calls,
       CASE WHEN outcome <> 'unknown' THEN len(json_extract(result, '$.options[0].puts[*]'))::INT END AS puts
FROM (
    SELECT *, list_sort(list_distinct([make_timestamp(e * 1000000)::DATE FOR e IN epochs])) AS available,
           CASE WHEN param IS NULL THEN 'nearest' WHEN list_contains(available::VARCHAR[], param) THEN 'found'
                ELSE 'unknown' END AS outcome
    FROM option_results
)
