SELECT symbol,
       CASE WHEN regexp_matches(symbol, '[-^]') OR NOT contains(body, marker) THEN '-'
            ELSE split_part(split_part(body[instr(body, marker) + length(marker):], '"', 1), '|', 1) END AS isin
FROM (
    SELECT *, CASE WHEN NOT contains(body, '"' || symbol || '|') AND contains(lower(body), lower(coalesce(param, symbol)))
                   THEN '"|' ELSE '"' || symbol || '|' END AS marker
    FROM api_responses WHERE endpoint = 'lookup' AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
