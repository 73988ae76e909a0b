SELECT DISTINCT page_id, symbol,
       nullif(regexp_extract(html, '"CrumbStore":\{"crumb":"([\pL\pN_]+)"', 1), '') AS crumb
FROM quote_pages
WHERE kind = 'history'
