-- Every page with a readable store; `age` is 1 for the newest of a symbol and kind.
SELECT symbol, kind, page_id, store,
       row_number() OVER (PARTITION BY symbol, kind ORDER BY fetched_at DESC, page_id DESC) AS age
FROM (
    SELECT *, regexp_extract(html, '(?s)root\.App\.main =(.*?);\n\}', 1) AS script,
           CASE WHEN json_valid(script) THEN script -> '$.context.dispatcher.stores.QuoteSummaryStore' END AS store
    FROM quote_pages
)
WHERE json_type(store) = 'OBJECT'
