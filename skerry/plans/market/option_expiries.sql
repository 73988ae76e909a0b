-- uses: option_results
SELECT symbol, make_timestamp(seconds * 1000000)::DATE AS expiry, max(seconds) AS expiry_epoch,
       bool_or(age = 1) AS still_offered
FROM (
    SELECT symbol, age, unnest(epochs) AS seconds
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) AS age
          FROM option_results)
)
GROUP BY ALL
