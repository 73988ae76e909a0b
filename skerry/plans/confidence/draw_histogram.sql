-- uses: draws
WITH ranges AS (
    SELECT run_id, min(value) - (min(value) = max(value))::INT / 2 AS a,
           max(value) + (min(value) = max(value))::INT / 2 AS b
    FROM draws GROUP BY run_id
), counts AS (
    SELECT run_id, least(floor(100 * (value - a) / (b - a)), 99)::INT AS bin, count(*) AS n
    FROM draws JOIN ranges USING (run_id) GROUP BY ALL
)
SELECT run_id, bin, a + bin * (b - a) / 100 AS bin_lo, a + (bin + 1) * (b - a) / 100 AS bin_hi,
       coalesce(n, 0) AS draws
FROM (SELECT *, unnest(range(100))::INT AS bin FROM ranges) LEFT JOIN counts USING (run_id, bin)
