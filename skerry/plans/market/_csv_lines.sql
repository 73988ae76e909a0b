-- uses: csv_downloads
SELECT *, string_split(line, ',') AS fields,
       CASE WHEN len(fields) = 7 AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
            THEN try_cast(fields[1] AS DATE) END AS trade_date,
       [CASE WHEN trade_date IS NOT NULL AND regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)') THEN f::DOUBLE END
        FOR f IN fields] AS numbers
FROM (SELECT response_id, symbol, unnest(range(len(lines)))::INT AS line_no, unnest(lines) AS line FROM csv_downloads)
WHERE line_no > 0 AND line <> ''
