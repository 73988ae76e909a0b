-- uses: current_days
SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM current_days
WHERE open + high + low + close + adj_close IS NOT NULL
